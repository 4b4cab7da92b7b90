"""Spark session settings the clearance jobs are tuned for.

The jobs are written for a large cluster: adaptive execution re-plans joins and
coalesces partitions at run time, skewed join partitions are split, and every
dimension that is broadcast is checked for size first (see
``workwarrant.operators.sizing``).  Tests and the local command line use the
same settings on ``local[N]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "workwarrant",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for written tables and models under the shared checkpoint folder.

    On a cluster the checkpoint folder must be configured (shared storage).  In
    local mode, when none is set, a fresh folder under the system temp
    directory is taken and recorded as the session's checkpoint folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="workwarrant-"))
    return f"{base.rstrip('/')}/{name}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows."""
    work_dir(df.sparkSession, "")
    return df.checkpoint()


def tag(*parts: object) -> str:
    """A short stable name for a folder derived from its inputs."""
    import hashlib

    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]
