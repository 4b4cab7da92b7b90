"""Training-data preparation on Spark: cleaning, near-duplicate removal, tokenising, packing, search.

Every operator takes DataFrames and column names and returns a DataFrame; none
reads a fixed path.  ``workwarrant.llm.queries`` applies them to a folder of
tables.
"""
