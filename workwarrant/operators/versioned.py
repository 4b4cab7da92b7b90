"""Keyed tables kept as versioned parquet folders (no table format needed).

``keyed_upsert`` is pure: base rows plus changes, one row per key, the change
winning.  ``write_version`` writes a new numbered folder under a root and
``read_latest`` reads the highest one, so a reader never sees a half-written
table and a rerun of the same batch yields the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.operators.dedupe import Order, first_per_key


def keyed_upsert(base: DataFrame | None, changes: DataFrame, key: list[str], versions: list[str] | None = None,
                 insert: bool = True) -> DataFrame:
    """Insert-or-update by ``key``.

    Without ``versions`` a change replaces the base row of its key; with them
    the row largest by those columns wins (ties to the change), which makes
    replaying an already applied batch a no-op.  ``insert=False`` only updates
    keys already present.
    """
    newest = [Order(v, descending=True) for v in (versions or [])]
    if base is None:
        return first_per_key(changes, key, newest)
    changes = changes.select(*base.columns)
    if not insert:
        changes = changes.join(base.select(*key), key, "left_semi")
    tagged = base.withColumn("_src", F.lit(1)).unionByName(changes.withColumn("_src", F.lit(0)))
    return first_per_key(tagged, key, newest + [Order("_src")]).drop("_src")


def insert_if_absent(base: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Base plus the new rows whose key is not stored yet; base rows never change."""
    fresh = new.select(*base.columns).join(base.select(*key), key, "left_anti")
    return base.unionByName(fresh)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root`` on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``root``; return its path."""
    versions = _versions(df.sparkSession, root)
    target = os.path.join(root, f"v={(versions[-1] + 1) if versions else 1}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
