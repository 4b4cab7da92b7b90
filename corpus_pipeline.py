"""From raw documents to packed training sequences.

Five stages, each over all rows that the stage before kept: reject documents of
low quality, remove boilerplate lines that spread over many sites, keep one of
each group of near duplicates, blank out secrets, and pack what is left into
windows.  All stages but the last return the columns of ``documents``; each result is
written to the shared folder and read again, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.llm import credentials, packing, quality, simhash, site_lines
from workwarrant.llm.common import table
from workwarrant.session import work_dir


def _as_documents(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted to the folder's labels, does not reject."""
    model = quality.train_quality(docs, table(spark, folder, "labels"))
    return _as_documents(quality.score_quality(docs, model, into="_score").where("_score >= 0.5"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand on ten sites or more; those left empty go."""
    return _as_documents(site_lines.drop_boilerplate(docs).where("n_removed_lines = 0 or trim(text) != ''"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _as_documents(simhash.keep_one_each(docs, words=4, distance=4))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every credential blanked out."""
    return _as_documents(credentials.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens."""
    return packing.pack(packing.tokenize(docs, packing.token_file()))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", distinct_documents),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    rows = table(spark, sf_dir, "documents")
    base = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, sf_dir).write.parquet(f"{base}/{number}")
        rows = spark.read.parquet(f"{base}/{number}")
    return rows
