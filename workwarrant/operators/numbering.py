"""Consecutive new ids for rows, without one task that counts them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.session import saved


def with_new_ids(rows: DataFrame, used: int, into: str) -> DataFrame:
    """``rows`` with ids ``used`` + 1, ``used`` + 2, ... in the column ``into``.

    Rows are counted within partitions; only the partitions' counts are summed in order.
    """
    placed = saved(rows.withColumn("_part", F.spark_partition_id()).withColumn("_line", F.monotonically_increasing_id()))
    parts = placed.groupBy("_part").agg(F.min("_line").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_shift", F.coalesce(earlier, F.lit(0)) - F.col("_first") + F.lit(used + 1)).select("_part", "_shift")
    return placed.join(parts, "_part").withColumn(into, F.col("_line") + F.col("_shift")).drop("_part", "_line", "_shift")
