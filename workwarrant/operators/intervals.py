"""Date spans that overlap or touch, merged into islands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAR = dt.date(9999, 12, 31)


def islands(rows: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    """``keys``, ``held_from`` and ``held_until``: the days ``[start, end)`` covers for each key, without overlaps.

    A null ``end`` never comes, and stays null.  Spans that end before they start cover nothing.
    """
    spans = rows.select(*keys, start.alias("held_from"), F.coalesce(end, F.lit(FAR)).alias("held_until"))
    spans = spans.where("held_from < held_until").distinct()
    order = Window.partitionBy(*keys).orderBy("held_from", "held_until")
    before = F.max("held_until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("begins", F.coalesce(before < F.col("held_from"), F.lit(True)).cast("int"))
    spans = spans.withColumn("island", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(*keys, "island").agg(F.min("held_from").alias("held_from"), F.max("held_until").alias("held_until"))
    return merged.withColumn("held_until", F.nullif("held_until", F.lit(FAR))).drop("island")
