"""Exact search for the largest inner products by branch and bound over columns.

Each task turns its vectors into shards in vertical layout, one row of numbers for each dimension.  A
query adds up products block of dimensions by block.  After each block, what the remaining dimensions can
add at most follows from the lengths of both remainders; vectors that can no longer reach the query's best
so far are dropped, and only the rest is looked at in the next block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Queries = dict[int, tuple[np.ndarray, np.ndarray]]


def whole_numbers(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are null or hold null or non-finite components are left out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null and v is not null")
    usable = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return rows.where(usable).select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"))


def remainders(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """For each block of dimensions (rows), the lengths of all columns over the later blocks, a little rounded up."""
    squares = [(b.astype(np.float64) ** 2).sum(axis=0) for b in blocks]
    whole = np.cumsum(squares[::-1], axis=0)[::-1]
    return [np.sqrt(later) * (1 + 1e-9) for later in [*whole[1:], 0 * whole[0]]]


def reaching(query: list[np.ndarray], query_rest: list[float], blocks: list[np.ndarray], rest: list[np.ndarray], least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Columns whose product with ``query`` may reach ``least``, and these products; all columns if ``least`` is None."""
    alive, total = None, 0
    for q, left, columns, mass in zip(query, query_rest, blocks, rest):
        total = total + q @ (columns if alive is None else columns[:, alive])
        if least is None:
            continue
        keep = np.flatnonzero(total + left * (mass if alive is None else mass[alive]) + 1 >= least)
        if len(keep) < len(total):
            alive, total = keep if alive is None else alive[keep], total[keep]
    return np.arange(len(total)) if alive is None else alive, total


def shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (one column each) of rows (id, v), up to ``size`` of one length at a time."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        ids, flat, lengths = batch[0].to_numpy(), batch[1].flatten().to_numpy(), batch[1].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            parts = waiting.setdefault(n, [])
            parts.append((ids[rows], flat[starts[rows, None] + np.arange(n)]))
            if sum(len(p[0]) for p in parts) >= size:
                yield np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).T
                waiting[n] = []
    for parts in waiting.values():
        if parts:
            yield np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).T


def search_columns(queries: Queries, count: int, width: int, size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows (id, v): ``query``, ``id``, ``score`` of each query's ``count`` largest products in this task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for ids, columns in shards(batches, size):
            names, wanted = queries.get(len(columns), (np.zeros(0, np.int64), np.zeros((0, len(columns)), np.int64)))
            largest = np.abs(wanted).max(initial=0) * float(np.abs(columns).max(initial=0)) * len(columns)
            kind = np.float64 if largest < 2**53 else np.int64  # doubles are exact up to there, and faster
            cuts = range(width, len(columns), width)
            blocks = np.split(np.ascontiguousarray(columns, kind), cuts)
            rest, parts = remainders(blocks), np.split(wanted.T.astype(kind), cuts)
            query_rest = np.array(remainders(parts)).reshape(len(parts), -1)
            for i, name in enumerate(names.tolist()):
                own_ids, own = best.get(name, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                at, scores = reaching([p[:, i] for p in parts], query_rest[:, i].tolist(), blocks, rest, own[-1] if len(own) == count else None)
                others = ids[at] != name
                own_ids, own = np.concatenate([own_ids, ids[at][others]]), np.concatenate([own, scores[others].astype(np.int64)])
                order = np.lexsort((own_ids, -own))
                order = order[np.sort(np.unique(own_ids[order], return_index=True)[1])][:count]
                best[name] = own_ids[order], own[order]
        if best:
            sizes = [len(b[0]) for b in best.values()]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(list(best), sizes)), *(pa.array(np.concatenate(c)) for c in zip(*best.values()))], ["query", "id", "score"])

    return run


def largest_products(vectors: DataFrame, is_query: Column, count: int = 5, at_once: int = 16384, width: int = 8, size: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` largest inner products of each query.

    ``vectors`` has ``id`` and whole numbers ``v``; ``is_query`` selects the queries by ``id``.  Products must fit 64-bit
    integers.  About ``at_once`` queries pass over all vectors together, which bounds what every task holds.
    A query is compared with vectors of its own length under another id.  Ties go to the smaller id; with
    fewer vectors than asked for, all are returned.  An id that occurs more than once is listed once, with its
    largest product; as a query it counts with the greatest of its vectors.
    """
    asked = vectors.where(is_query).groupBy("id").agg(F.max("v").alias("v"))
    passes = max(1, -(-asked.count() // at_once))
    found = []
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).collect()
        lengths = {len(r.v) for r in rows}
        queries = {n: (np.array([r.id for r in rows if len(r.v) == n]), np.array([r.v for r in rows if len(r.v) == n], np.int64).reshape(-1, n)) for n in lengths}
        found.append(vectors.select("id", "v").mapInArrow(search_columns(queries, count, width, size), "query long, id long, score long"))
    best = reduce(DataFrame.union, found).groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
