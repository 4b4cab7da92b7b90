"""Near-duplicate documents by SimHash fingerprints and vantage points.

Two fingerprints are linked when at most ``distance`` of their 64 bits differ.
Cut into more blocks than that, linked fingerprints agree fully on some
choice of blocks; each such choice is a shard around the vantage value of those
blocks, and every fingerprint belongs to one shard per choice.  Within a shard,
fingerprints are sorted by their Hamming distance to a vantage point, and by the
triangle inequality each is compared only with those whose distance lies within
reach of its own.  Shards that grow large are first dealt out by rings around
their vantage point, with neighbouring rings overlapping, until they are small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import cut, map_rows
from workwarrant.llm.components import components


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the word shingles of a whole text, A-Z taken as a-z; no words: 0."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts, stops = (ends - [len(p) + 1 for p in parts]).tolist(), (ends - 1).tolist()
    stops = stops[words - 1 :] or stops[-1:]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for at in range(0, len(stops), 1 << 15):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[at:], stops[at : at + (1 << 15)])], np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every whole text."""

    def make():
        return lambda doc_id, text: (doc_id, fingerprint(text, words))

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return map_rows(rows, make, pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())]), "doc_id long, fingerprint long")


def block_choices(distance: int, count: int, crowd: int = 64) -> list[int]:
    """Bit masks such that two values within ``distance`` agree under one of them.

    The bits form ``distance + k`` blocks, of which any ``k`` may have to agree; ``k``
    is the smallest for which ``count`` even values fill shards of ``crowd`` at most.
    """
    k = 1
    while k < 8 and count / 2 ** (64 * k // (distance + k)) > crowd and comb(distance + k + 1, k + 1) <= 300:
        k += 1
    edges = [64 * i // (distance + k) for i in range(distance + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_shard(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of one shard that near links connect, one per value at most.

    Reached values leave the set still to reach, so a dense group takes one
    comparison each and never all pairs.
    """
    order = np.argsort(np.bitwise_count(values ^ values[0]), kind="stable")
    values = values[order]
    away = np.bitwise_count(values ^ values[0]).astype(np.int64)
    left, found_a, found_b, queue = np.arange(len(values)), [], [], []
    while len(left) or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        lo, hi = np.searchsorted(away[left], [away[x] - distance, away[x] + distance + 1])
        near = left[lo:hi][np.bitwise_count(values[left[lo:hi]] ^ values[x]) <= distance]
        if len(near):
            found_a.append(np.full(len(near), values[x]))
            found_b.append(values[near])
            queue += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *found_a]), np.concatenate([empty, *found_b])


def _link_all(distance: int):
    def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, sizes = np.concatenate([[0], cuts]), np.diff([0, *cuts, len(values)])
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        shard = np.repeat(np.arange(len(sizes)), sizes)
        small = np.repeat(sizes <= 17, sizes)
        for gap in range(1, min(int(sizes.max()), 17)):
            same = small[gap:] & (shard[gap:] == shard[:-gap])
            near = same & (np.bitwise_count(values[gap:] ^ values[:-gap]) <= distance)
            a.append(values[:-gap][near])
            b.append(values[gap:][near])
        for at, n in zip(starts[sizes > 17], sizes[sizes > 17]):
            x, y = link_shard(values[at : at + n], distance)
            a.append(x)
            b.append(y)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:3], axis=1)])
            values = np.concatenate([values, columns[3].view(np.uint64)])
            inside = np.any(keys != keys[-1], axis=1).sum()
            if inside:
                yield link(keys[:inside], values[:inside])
                keys, values = keys[inside:], values[inside:]
        if len(values):
            yield link(keys, values)

    return run


def near_links(prints: DataFrame, distance: int = 4, largest: int = 20_000) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``distance`` bits.

    Not every near pair is listed: values that others already connect need no link of their own.
    """
    masks = block_choices(distance, prints.count())
    choice = F.array(*[F.struct(F.lit(i).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shard"), F.lit(0).cast("long").alias("ring")) for i, m in enumerate(masks)])
    shards = prints.select("fingerprint", F.explode(choice).alias("s")).select("s.*", "fingerprint")
    key = ["choice", "shard", "ring"]
    for _ in range(3):
        large = cut(shards.groupBy(*key).agg(F.count("*").alias("n"), F.min("fingerprint").alias("vantage")).where(F.col("n") > largest).drop("n"))
        if large.isEmpty():
            break
        ring = F.floor(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage"))) / (distance + 1))
        dealt = shards.join(F.broadcast(large) if large.count() < 10_000 else large, key, "left")
        inner = F.when(F.col("vantage").isNull(), F.array(F.col("ring"))).otherwise(F.array(F.col("ring") * 64 + ring + 1, F.col("ring") * 64 + ring + 2))
        shards = cut(dealt.select("choice", "shard", F.explode(inner.cast("array<long>")).alias("ring"), "fingerprint"))
    return shards.repartition(*key).sortWithinPartitions(*key, "fingerprint").mapInArrow(_link_all(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Every row takes part: null texts and texts without words have fingerprint 0 and
    are linked like any other.  Repeated rows give repeated rows.  A null id keeps its
    row; a group of null ids alone has a null component.
    """
    prints = cut(fingerprints(docs, id_col, text_col, words))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without an id stay, since none of them is the smallest.  Of rows that repeat
    both id and text, one stays.
    """
    groups = cut(near_duplicates(docs, id_col, text_col, words, distance))
    kept = groups.where("doc_id is null or doc_id = component_id").groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows"))
    one_each = docs.join(kept.drop("_rows"), F.col(id_col).cast("long").eqNullSafe(F.col("_kept")), "left_semi")
    return one_each if kept.where("_kept is not null and _rows > 1").isEmpty() else one_each.dropDuplicates([id_col, text_col])
