"""Ranked lexical search by pipelined term partitioning.

Documents are indexed in shards of a few thousand.  The terms that the items ask for are dealt
to owners, rare terms first.  Bundles of items pass one owner after another: in each stage a
bundle's sparse accumulators, one score for each item and document of a shard, meet the owner's
postings in a cogroup, which adds their whole-number contributions.  Since frequent terms come
last, accumulators stay short until then.  The last owner keeps each item's best documents of a
shard, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.llm.common import cut, small_batches

# Digits, letters and every byte of a code point beyond ASCII belong to terms.
LOWERED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

POSTINGS = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("doc", pa.list_(pa.int64())), ("tf", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
CARRIED = "bundle long, shard long, item long, doc array<long>, score array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII digits and letters, A-Z lower-cased, and of all other characters."""
    return (text or b"").translate(LOWERED).split()


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item``, ``term``: each term of an item once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, t.decode("utf-8", "replace")) for i, text in zip(*(c.to_pylist() for c in batch.columns)) for t in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.string())], ["item", "term"])

    rows = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").cast("binary")).where("item is not null")
    return rows.mapInArrow(run, "item long, term string").distinct()


def index_shards(terms: list[str], shard_docs: int, shard_hits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows (doc, text): postings of ``terms`` in shards of at most ``shard_docs`` documents.

    One row for each shard and term: the documents with it, how often each has it, and how many terms
    each has.  A row without a term does the same for all documents of the shard.  A shard ends
    early at ``shard_hits`` postings, or before an id that it already has.
    """
    number = {t.encode(): i for i, t in enumerate(terms)}

    def postings(shard: int, docs: list[int], sizes: list[int], found: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        at = np.repeat(np.arange(len(docs)), [len(f) for f in found])
        term, tf = np.concatenate(found), np.concatenate(times)
        order = np.argsort(term, kind="stable")
        at, term, tf = at[order], term[order], tf[order]
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        at, tf = np.concatenate([at, np.arange(len(docs))]), np.concatenate([tf, np.zeros(len(docs), np.int64)])
        ends = pa.array(np.concatenate([starts, [len(term), len(at)]]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int64())) for v in (np.array(docs)[at], tf, np.array(sizes)[at])]
        names = [terms[i] for i in term[starts].tolist()] + [None]
        return pa.RecordBatch.from_arrays([pa.array([shard] * len(names), pa.int64()), pa.array(names, pa.string()), *lists], schema=POSTINGS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, hits = TaskContext.get().partitionId() << 32, 0
        docs: dict[int, int] = {}
        found, times = [], []
        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if doc in docs or len(docs) == shard_docs or hits >= shard_hits:
                    yield postings(shard, list(docs), list(docs.values()), found, times)
                    shard, hits, docs, found, times = shard + 1, 0, {}, [], []
                words = terms_of(text)
                ids = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                ids, tf = np.unique(ids[ids >= 0], return_counts=True)
                docs[doc], hits = len(words), hits + len(ids)
                found.append(ids)
                times.append(tf)
        if docs:
            yield postings(shard, list(docs), list(docs.values()), found, times)

    return run


def add_contributions(documents: int, terms: int, keep: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's stage for one bundle and shard: accumulators plus contributions of the owner's postings.

    ``documents`` and ``terms`` count the whole corpus.  With ``keep``, only each item's so many best documents go on.
    """

    def values(table: pa.Table, column: str) -> list[np.ndarray]:
        lists = table[column].combine_chunks()
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        return np.split(flat, ends[:-1]) if len(lists) else []

    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        key = (carried if carried.num_rows else postings).slice(0, 1).to_pylist()[0]
        doc, wanted, before = values(postings, "doc"), values(postings, "items"), values(carried, "doc")
        items = np.unique(np.concatenate([carried["item"].to_numpy(), *wanted]))
        docs = np.unique(np.concatenate([*before, *doc]))
        total = np.zeros((len(items), len(docs)), np.int64)
        for item, at, score in zip(carried["item"].to_numpy(), before, values(carried, "score")):
            total[np.searchsorted(items, item), np.searchsorted(docs, at)] = score
        for weight, who, at, tf, n in zip(postings["weight"].to_numpy(), wanted, doc, values(postings, "tf"), values(postings, "n")):
            length = 10 + 90 * n * documents // terms
            total[np.ix_(np.searchsorted(items, who), np.searchsorted(docs, at))] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))
        out = []
        for item, scores in zip(items.tolist(), total):
            at = np.flatnonzero(scores)
            if keep and len(at) > keep:
                at = at[scores[at] >= np.partition(scores[at], -keep)[-keep]]
                at = at[np.lexsort((at, -scores[at]))][:keep]
            if len(at):
                out.append((key["bundle"], key["shard"], item, docs[at], scores[at]))
        types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], ["bundle", "shard", "item", "doc", "score"])

    return add


def rank_block(docs: DataFrame, pairs: DataFrame, count: int, owners: int, bundle: int, shard_docs: int, shard_hits: int) -> DataFrame:
    """``item``, ``doc``, ``score`` of the best documents of each shard for the items of ``pairs`` (``item``, ``term``)."""
    spark = docs.sparkSession
    terms = [r.term for r in pairs.select("term").distinct().collect()]
    small_batches(spark)
    index = cut(docs.mapInArrow(index_shards(terms, shard_docs, shard_hits), "shard long, term string, doc array<long>, tf array<long>, n array<long>"))
    corpus = index.where("term is null").agg(F.expr("sum(size(filter(n, x -> x > 0)))").alias("docs"), F.expr("sum(aggregate(n, 0L, (a, x) -> a + x))").alias("terms")).first()
    documents, total = corpus.docs or 0, corpus.terms or 1
    held = index.where("term is not null").groupBy("term").agg(F.sum(F.size("doc")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owned = held.select("term", weight.alias("weight"), F.ntile(owners).over(Window.orderBy("df", "term")).alias("owner"))
    bundles = max(1, -(-pairs.select("item").distinct().count() // bundle))
    wanted = pairs.groupBy(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "term").agg(F.collect_list("item").alias("items"))
    postings = index.join(cut(wanted.join(owned, "term")), "term")
    carried = spark.createDataFrame([], CARRIED)
    for owner in range(1, owners + 1):
        add = add_contributions(documents, total, count if owner == owners else None)
        own = postings.where(F.col("owner") == owner).select("bundle", "shard", "weight", "items", "doc", "tf", "n")
        carried = carried.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard")).applyInArrow(add, CARRIED)
    return carried.select("item", F.explode(F.arrays_zip("doc", "score")).alias("x")).select("item", "x.doc", "x.score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", owners: int = 4, bundle: int = 256, most_terms: int = 500_000, shard_docs: int = 4096, shard_hits: int = 1 << 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``count`` best documents for each item.

    Scores are whole numbers: rare terms weigh more, repeats of a term count less and less, and long
    documents need more of them.  Equal scores go to the smaller id; documents that score nothing are not listed.
    Items are searched for in blocks that ask for about ``most_terms`` terms, which bounds what every task must
    know.  Null and empty texts have no terms; rows without an id take no part.  Items that share an id are one
    item with the terms of all.  Documents that share an id count each for itself, and the id is listed once,
    with its best score.  An empty table on either side gives an empty result.
    """
    pairs = cut(item_terms(items, item_col, text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text")).where("doc is not null")
    blocks = max(1, -(-pairs.count() // most_terms))
    part = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [rank_block(rows, pairs.where(part == b), count, owners, bundle, shard_docs, shard_hits) for b in range(blocks)]
    best = reduce(DataFrame.union, found).groupBy("item", "doc").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
