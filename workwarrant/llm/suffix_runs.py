"""Removal of byte strings that occur more than once anywhere, by merging sorted suffixes.

Stretches of text that repeat as a whole are told by their hashes, and so are single
strings where very many stretches share a core.  The suffixes of all others that share
a core are sorted where they lie, each run
front-coded: the order of its suffixes, and how much each shares with the one
before.  Runs are exchanged by core and combined by a tree of losers, which
compares two suffixes only beyond the prefix both are known to share with the
last one out.  Neighbours in the merged order that share the whole length repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm import repeats
from workwarrant.llm.common import map_rows


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes are equal, given that the first ``known`` are."""
    most, step = min(len(a), len(b)), 8
    while known < most and a[known : known + step] == b[known : known + step]:
        known, step = min(known + step, most), step * 4
    while step > 1 and known < most:
        step = max(1, step // 2)
        if a[known : known + step] == b[known : known + step]:
            known = min(known + step, most)
    while known < most and a[known] == b[known]:
        known += 1
    return known


def sorted_run(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of ``length`` bytes in order, and what each shares with the one before."""
    strings = [text[i : i + length] for i in range(len(text) - length + 1)]
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared = [0, *(shared_prefix(strings[i], strings[j]) for i, j in zip(order, order[1:]))]
    return np.array(order, np.int32), np.array(shared, np.int32)


def merge_runs(runs: list[tuple[bytes, list[int], list[int]]], length: int) -> Iterator[tuple[int, int, int]]:
    """All strings of front-coded runs in order: run, place, and what each shares with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [text[order[0] : order[0] + length] for text, order, _ in runs] + [None] * (size - len(runs))
    at, shared, losers = [0] * size, [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; what the loser shares is known towards the winner from then on."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = shared_prefix(x, y, shared[a])
        first, second = (a, b) if both == length or x[both] < y[both] else (b, a)
        shared[second] = both
        return first, second

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while heads[best] is not None:
        text, order, known = runs[best]
        k = at[best]
        yield best, order[k], shared[best]
        at[best] = k = k + 1
        heads[best] = text[order[k] : order[k] + length] if k < len(order) else None
        shared[best] = known[k] if k < len(order) else 0
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_places(runs: list[tuple[bytes, list[int], list[int]]], length: int) -> list[np.ndarray]:
    """For each run, which of its strings occur more than once in all runs together."""
    found = [np.zeros(len(order), bool) for _, order, _ in runs]
    before = None
    for run, place, shared in merge_runs(runs, length):
        if shared == length and before:
            found[run][place] = found[before[0]][before[1]] = True
        before = run, place
    return found


BYTES = repeats.Units(lambda text: np.frombuffer(text.encode("utf-8", "replace"), np.uint8), lambda raw: np.arange(len(raw) + 1))


RUN = pa.schema([("core", pa.int64()), ("piece", pa.int64()), ("doc", pa.int64()), ("text", pa.binary()), ("order", pa.binary()), ("shared", pa.binary())])


def _sort(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            runs = [sorted_run(text, length) for text in part["text"].to_pylist()]
            packed = [pa.array([x.astype("<u2").tobytes() for x in c], pa.binary()) for c in zip(*runs)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in ("core", "piece", "doc", "text")), *packed], schema=RUN)


def _merge(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names, core, group = ["core", "piece", "doc", "lo", "hi"], None, []

    def close() -> pa.RecordBatch:
        found = repeated_places([g[2:] for g in group], length) if len(group) > 1 else []
        rows = [(core, piece, doc, lo, hi) for (piece, doc, *_), marked in zip(group, found) for lo, hi in repeats.ranges(marked)]
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    for batch in batches:
        for key, piece, doc, text, order, shared in zip(*(c.to_pylist() for c in batch.columns)):
            if key != core:
                if group:
                    yield close()
                core, group = key, []
            group.append((piece, doc, text, np.frombuffer(order, "<u2").tolist(), np.frombuffer(shared, "<u2").tolist()))
    if group:
        yield close()


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``doc_id``, ``kept`` (bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    A byte goes if it lies in a string of ``length`` bytes (at most 32,768) that also
    starts anywhere else, in the same document or another.  Null texts are empty.
    Rows that repeat each other repeat in all their strings.
    """
    rows = repeats.keyed(docs, id_col, text_col)
    windows, again = repeats.Windows(length, min(24, length)), F.expr("n > 1")
    stretches = repeats.find_stretches(rows, windows, BYTES)
    pieces = repeats.pieces_to_compare(rows, stretches, windows, BYTES)
    runs = pieces.where("not crowded").mapInArrow(lambda b: _sort(b, length), "core long, piece long, doc long, text binary, order binary, shared binary")
    merged = runs.repartition("core").sortWithinPartitions("core").mapInArrow(lambda b: _merge(b, length), "core long, piece long, doc long, lo long, hi long")
    crowded = repeats.compare_crowded(pieces, windows, BYTES, again)
    spans = repeats.by_document(stretches, again, merged.union(crowded))

    def make():
        def apply(doc, text, spans):
            raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            if not spans:
                return doc, raw.tobytes(), len(raw), 0, 0
            gone = repeats.covered(len(raw), spans, length)
            return doc, raw[~gone].tobytes(), len(raw), int(gone.sum()), len(list(repeats.ranges(gone)))

        return apply

    schema = pa.schema([("doc", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    joined = rows.join(spans, ["doc", "row"], "left").select("doc", "text", "spans")
    return map_rows(joined, make, schema, "doc long, kept binary, n_bytes long, n_removed long, n_spans long").select(repeats.unkeyed(), "kept", "n_bytes", "n_removed", "n_spans")
