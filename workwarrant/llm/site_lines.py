"""Removal of boilerplate lines that spread over many sites.

Each line is hashed; a HyperLogLog sketch per hash counts the distinct sites on
which it stands, and sketches merge by aggregation, so a line that fills a third
of the corpus costs no more than its sketch.  Lines whose estimate lies near the
threshold get an exact distinct count.  A boilerplate line stays in the document
with the smallest id that has it and goes from all others, so no text is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import cut


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10, margin: float = 0.25) -> DataFrame:
    """``line`` (hash), ``keeper`` (smallest document id) and ``sites`` of lines on ``min_sites`` sites or more.

    A null site is no site.  Blank lines are never boilerplate.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    spread = lines.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("about"))
    wide = cut(spread.where(F.col("about") >= min_sites * (1 - margin)))
    near = wide.where(F.col("about") <= min_sites * (1 + margin)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("site").alias("exact"))
    return wide.join(exact, "line", "left").select("line", "keeper", F.coalesce("exact", "about").alias("sites")).where(F.col("sites") >= min_sites)


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str | None = None) -> DataFrame:
    line = F.expr("transform(split(text, '\n'), x -> if(trim(x) = '', null, xxhash64(trim(x))))")
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *([F.col(site_col).cast("string").alias("site")] if site_col else [])]
    keep = ["doc_id", *(["site"] if site_col else [])]
    return docs.select(*columns).select(*keep, F.posexplode(line).alias("at", "line")).where("line is not null")


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` without the boilerplate lines of other sites; adds ``n_removed_lines``.

    Every row stays, with all its columns.  A document whose lines all go has an
    empty text; a null text stays null.  Rows that share an id lose the same lines.
    """
    common = boilerplate_lines(docs, id_col, text_col, site_col, min_sites)
    gone = _lines(docs, id_col, text_col).join(common, "line").where("doc_id != keeper").groupBy(F.col("doc_id").alias("_gone_id")).agg(F.collect_set("line").alias("_gone"))

    @F.pandas_udf("struct<text:string,n:long>")
    def without(text, hashes, gone):
        import pandas as pd

        out = []
        for t, h, g in zip(text, hashes, gone):
            drop = set() if g is None else set(g)
            if t is None or not drop:
                out.append((t, 0))
                continue
            kept = [line for line, x in zip(t.split("\n"), h) if x not in drop]
            out.append(("\n".join(kept), len(h) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n"])

    hashes = F.when(F.col("_gone").isNull(), F.lit(None)).otherwise(F.transform(F.split(F.col(text_col), "\n", -1), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))).otherwise(F.lit(0).cast("long"))))
    joined = docs.join(gone, F.col(id_col).cast("long") == F.col("_gone_id"), "left")
    done = joined.withColumn("_kept", without(F.col(text_col), hashes, F.col("_gone")))
    return done.withColumn(text_col, F.col("_kept.text")).withColumn("n_removed_lines", F.col("_kept.n")).drop("_kept", "_gone", "_gone_id")
