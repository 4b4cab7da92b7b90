"""Finding where texts may repeat each other, before any exact comparison.

A window is a fixed number of consecutive units, words or bytes.  The same window
has the same anchor wherever it stands: the short run of units in it with the
smallest hash.  Neighbouring windows with the same anchor form a stretch, and all
of them contain the stretch's core.  Two equal windows therefore lie in stretches
with equal cores, and stretches that are equal as a whole repeat in all their
windows.  Only stretches that share a core but differ elsewhere are left to
compare unit by unit.  A core that very many stretches share would bring too many of
them together, so there each window is compared by its own hash instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import cut
from workwarrant.session import work_dir

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 17
CROWD = 100  # stretches that are compared with each other at once
STRETCH = "doc long, row int, core long, piece long, first int, last int"
SPANS = "array<struct<first:int,last:int>>"


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


POWERS = Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def sums(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums up to each place, and the factors that make differences of them independent of the place."""
    up, down = POWERS.reach(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=total[1:])
    return total[starts], down[starts]


class Units(NamedTuple):
    """How a text becomes the bytes to compare, and where the units in them start, the end last."""

    raw: Callable[[str], np.ndarray]
    starts: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What repeats: ``length`` units in a row; anchors are ``anchor`` units long."""

    length: int
    anchor: int

    def stretches(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows (core, piece, first, last) of a text; ``starts`` are its units' places, its end last."""
        found, n = [np.zeros((0, 4), np.int64)], len(starts) - 1
        for at in range(0, n - self.length + 1, SEGMENT):
            part = starts[at : at + SEGMENT + self.length]
            rows = self._segment(raw[part[0] : part[-1]], part - part[0])
            rows[:, 2:] += at
            found.append(rows)
        return np.concatenate(found)

    def hashes(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash of each window of a stretch."""
        total, down = sums(raw, starts)
        return mix((total[self.length :] - total[: -self.length]) * down[: -self.length]).view(np.int64)

    def _segment(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total, down = sums(raw, starts)
        of = lambda i, j: mix((total[j] - total[i]) * down[i])
        n, width = len(starts) - self.length, self.length - self.anchor + 1
        low = np.uint64((1 << 18) - 1)
        grams = len(starts) - self.anchor
        hashes = mix((total[self.anchor :] - total[:-self.anchor]) * down[:-self.anchor]) & ~low | np.arange(grams, dtype=np.uint64)
        filled = np.full(-(-grams // width) * width, ~np.uint64(0))
        filled[:grams] = hashes
        blocks = filled.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
        half = (width + 1) // 2
        far = anchor - np.arange(n) >= half
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (far[1:] != far[:-1])) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [n]]) - 1
        anchor, far = anchor[first], far[first]
        core = of(np.where(far, anchor - half, anchor), np.where(far, anchor - width + 1, anchor - half + 1) + self.length)
        piece = of(first, last + self.length) + (last - first).astype(np.uint64)
        return np.stack([core.view(np.int64), piece.view(np.int64), first, last], axis=1)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` (the id, a null as the smallest), ``row`` (hash of the text, for rows that share an id) and ``text``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(text).alias("row"), text.alias("text"))


def unkeyed(doc: str = "doc") -> Column:
    """The document id again."""
    return F.when(F.col(doc) != -(1 << 63), F.col(doc)).alias("doc_id")


def find_stretches(rows: DataFrame, windows: Windows, units: Units) -> DataFrame:
    """The stretches of every text that share their core with another one.

    ``mixed`` tells whether stretches with that core differ, and ``crowded`` whether there are also
    more than ``CROWD`` of them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [windows.stretches(raw, units.starts(raw)) for raw in map(units.raw, part["text"].to_pylist())]
                of = pa.array(np.repeat(np.arange(len(found)), [len(r) for r in found]))
                core, piece, first, last = np.concatenate([np.zeros((0, 4), np.int64), *found]).T
                arrays = [part["doc"].take(of), part["row"].take(of), *(pa.array(np.ascontiguousarray(c)) for c in (core, piece)), *(pa.array(c.astype(np.int32)) for c in (first, last))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc", "row", "core", "piece", "first", "last"])

    spark = rows.sparkSession
    place = f"{work_dir(spark, 'stretches')}-{uuid.uuid4().hex}"
    rows.mapInArrow(run, STRETCH).write.parquet(place)
    found = spark.read.schema(STRETCH).parquet(place)
    shared = found.groupBy("core").agg(F.count("*").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed")).where("n > 1")
    return cut(found.join(shared.select("core", "mixed", (F.col("mixed") & (F.col("n") > CROWD)).alias("crowded")), "core"))


PIECE = pa.schema([("core", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("crowded", pa.bool_()), ("text", pa.binary())])


def pieces_to_compare(rows: DataFrame, stretches: DataFrame, windows: Windows, units: Units) -> DataFrame:
    """``core``, ``piece``, ``doc``, ``crowded`` and ``text``: each stretch whose core also stands in a different one, as it first occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc", "text", "parts"))):
                raw = units.raw(text)
                starts = units.starts(raw)
                found = [(p["core"], p["piece"], doc, p["crowded"], raw[starts[p["first"]] : starts[p["last"] + windows.length]].tobytes()) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*found), PIECE)], schema=PIECE)

    kinds = stretches.where("mixed").groupBy("core", "piece", "crowded").agg(F.min(F.struct("doc", "row", "first", "last")).alias("at"))
    wanted = kinds.groupBy("at.doc", "at.row").agg(F.collect_list(F.struct("core", "piece", "crowded", "at.first", "at.last")).alias("parts"))
    texts = rows.join(wanted, ["doc", "row"]).dropDuplicates(["doc", "row"]).select("doc", "text", "parts")
    return cut(texts.mapInArrow(run, "core long, piece long, doc long, crowded boolean, text binary"))


def compare_crowded(pieces: DataFrame, windows: Windows, units: Units, repeats: Column) -> DataFrame:
    """The repeated windows of pieces with crowded cores, as ``by_document`` takes them.

    ``repeats`` says which windows count, given ``least`` (smallest document with the
    window) and ``n``.  Both are gathered for each window's hash, so no task holds all
    pieces of a core.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                raws = [np.frombuffer(t, np.uint8) for t in part["text"].to_pylist()]
                found = [windows.hashes(raw, units.starts(raw)) for raw in raws]
                of = pa.array(np.repeat(np.arange(len(found)), [len(h) for h in found]))
                places = np.concatenate([np.arange(len(h)) for h in found])
                yield pa.RecordBatch.from_arrays([*(part[k].take(of) for k in ("core", "piece", "doc")), pa.array(places), pa.array(np.concatenate(found))], ["core", "piece", "doc", "lo", "window"])

    each = cut(pieces.where("crowded").mapInArrow(run, "core long, piece long, doc long, lo long, window long"))
    shared = each.groupBy("core", "window").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1")
    return each.join(shared, ["core", "window"]).where(repeats).select("core", "piece", "doc", "lo", F.col("lo").alias("hi"))


def by_document(stretches: DataFrame, whole: Column, compared: DataFrame) -> DataFrame:
    """Ranges of repeated windows of each text: ``doc``, ``row`` and ``spans``.

    ``whole`` says which stretches repeat as a whole, given ``least`` (smallest document
    with it) and ``n``; ``compared`` has ranges ``lo`` to ``hi`` within the stretch
    (``core``, ``piece``) of the document ``doc``.
    """
    kinds = stretches.groupBy("core", "piece").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1")
    full = stretches.join(kinds, ["core", "piece"]).where(whole).select("doc", "row", "first", "last")
    part = stretches.where("mixed").join(compared, ["core", "piece", "doc"]).select("doc", "row", (F.col("first") + F.col("lo")).alias("first"), (F.col("first") + F.col("hi")).alias("last"))
    return full.union(part).distinct().groupBy("doc", "row").agg(F.collect_list(F.struct("first", "last")).cast(SPANS).alias("spans"))


def covered(n: int, spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``n`` units a repeated window covers."""
    change = np.zeros(n + 1, np.int64)
    if spans:
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] + length for s in spans], -1)
    return np.cumsum(change)[:-1] > 0


def ranges(marked: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())
