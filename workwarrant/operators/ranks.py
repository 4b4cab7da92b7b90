"""Ranks and exact quantiles over any number of distinct values, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.session import work_dir


def with_below(counts: DataFrame, order: list[str], n: str, partitions: int = 64) -> DataFrame:
    """``counts`` with ``below``, the sum of ``n`` over all rows before each one in ``order``.

    Rows are dealt to ranges of the order and written once, so that all uses see
    the same ranges.  Each range starts from the total of those before it, a table with
    a row per range, and only then is a running sum taken inside it.  ``order`` must be unique.
    """
    work_dir(counts.sparkSession, "checkpoints")
    dealt = counts.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_part").agg(F.sum(n).alias("_total"), F.min(F.struct(*order)).alias("_first"))
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before.orderBy("_first")), F.lit(0)).alias("_start"))
    inside = before.partitionBy("_part").orderBy(*order)
    rows = dealt.join(F.broadcast(starts), "_part")
    return rows.withColumn("below", F.col("_start") + F.coalesce(F.sum(n).over(inside), F.lit(0))).drop("_part", "_start")


def exact_quantiles(long: DataFrame, steps: int = 10) -> DataFrame:
    """Per ``feature``: its quantiles ``q`` at 0, 1/steps, ... 1, interpolated between neighbours, and its ends.

    Null values take no part, and a feature without any other value has no row.
    """
    counts = long.filter("v is not null").groupBy("feature", "v").agg(F.count("*").alias("n"))
    ranked = with_below(counts, ["feature", "v"], "n")
    whole = ranked.groupBy("feature").agg(
        F.min("below").alias("_start"), F.sum("n").alias("_rows"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    places = F.array(*[F.struct(F.lit(i).alias("i"), ((F.col("_rows") - 1) * F.lit(i / steps)).alias("at")) for i in range(steps + 1)])
    rank = F.col("below") - F.col("_start")
    here = lambda place: (place >= rank) & (place < rank + F.col("n"))
    near = F.filter(places, lambda p: here(F.floor(p["at"])) | here(F.ceil(p["at"])))
    found = ranked.join(F.broadcast(whole), "feature").withColumn("p", F.explode(near))
    at = F.col("p.at")
    ends = found.groupBy("feature", "low", "high", "p").agg(
        F.max(F.when(here(F.floor(at)), F.col("v"))).alias("left"), F.max(F.when(here(F.ceil(at)), F.col("v"))).alias("right")
    )
    between = (F.ceil(at) - at) * F.col("left") + (at - F.floor(at)) * F.col("right")
    value = F.when(F.col("left") == F.col("right"), F.col("left")).otherwise(between)
    ordered = F.array_sort(F.collect_list(F.struct("p.i", value.alias("value"))))
    return ends.groupBy("feature", "low", "high").agg(ordered.alias("q")).select("feature", F.col("q.value").alias("q"), "low", "high")
