"""Each operator over a folder of tables: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.llm import byte_bpe, credentials, fingerprints, lexical, manifest, neighbours, packing, passages, products, quality, simhash, site_lines, suffix_runs
from workwarrant.llm.common import table


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the fixed patterns, and all spans."""
    return credentials.secret_report(credentials.find_secrets(table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens in the corpus's own mixture of sources."""
    return packing.pack(packing.tokenize(table(spark, folder, "documents"), packing.token_file()))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as counts and digests."""
    return byte_bpe.round_trip_report(table(spark, folder, "documents"), byte_bpe.rank_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model fitted to two of three folds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out() -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten sites or more."""
    return site_lines.drop_boilerplate(table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.edited_versions(table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has."""
    kept = passages.drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once."""
    kept = suffix_runs.drop_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents by source; every fifth document is checked with its text changed to lower case."""
    docs = table(spark, folder, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = lambda text: manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, fields(small))
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("hash"), changed.alias("changed"))
    rows = manifest.manifest(leaves, "source", ["doc_id"])
    folded = manifest.fold(F.coalesce("changed", "hash"), F.col("siblings"))
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    rows = rows.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with the others, in whole numbers."""
    return products.largest_products(products.whole_numbers(table(spark, folder, "embeddings")), F.col("id") % 50 == 0)
