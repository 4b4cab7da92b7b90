"""Helpers that several operators share: cutting lineage, reading tables, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from workwarrant.session import work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, stored as Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written rows.

    The rows survive the loss of an executor, and later steps do not repeat the
    work above them.  A folder is set only where the session names none.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, where the session sets no limit to their bytes.

    Spark copies the unsent rest of a batch each time the Python process takes a part
    of it, so large batches of texts cost far more than small ones.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "256k")


def map_rows(rows: DataFrame, make: Callable[[], Callable[..., tuple]], schema: pa.Schema, columns: str) -> DataFrame:
    """Each of ``rows`` turned into one row of ``schema`` (``columns`` in Spark's words) by ``per_row``."""
    small_batches(rows.sparkSession)
    return rows.mapInArrow(per_row(make, schema), columns)


def per_row(make: Callable[[], Callable[..., tuple]], schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that turns each row into one row of ``schema``.

    ``make`` runs once per task and returns the function applied to each row's
    values, so that caches and models live as long as the task.  Output batches
    follow the input batches, which bounds memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in range(0, batch.num_rows, 2000):
                columns = [c.to_pylist() for c in batch.slice(part, 2000).columns]
                rows = [apply(*row) for row in zip(*columns)]
                arrays = [pa.array(list(values), field.type) for values, field in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run
