"""Approximate nearest neighbours by neighbour graphs (NN-descent) and greedy search on them.

Equal vectors are one node.  Nodes are dealt into shards of bounded size, and each shard
gets a graph of its own.  Its nodes first find neighbours among those on the same side of some
random planes.  Then, until hardly a link changes, each node's neighbours, in both directions,
are compared with one another, since neighbours of neighbours are likely neighbours; every node
keeps the nearest.  A query visits all shards.  In each it moves along links to ever
nearer nodes until it finds none; the best are scored in double precision.

A vector travels to its shard once, and the work on it depends on the size of a shard, not of the table.
So does the share of true neighbours that are found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.llm.common import cut

LINK = "a long, b long, near float"
SHARD = 16384


def nodes_of(vectors: DataFrame, copies: int) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors of ``id``, ``v`` as ``node`` and ``v``; and per node its ``copies`` smallest ids as ``node``, ``id``.

    Vectors count as equal if two hashes of them, 96 bits in all, are.
    """
    same = [F.xxhash64("v").alias("h"), F.hash("v").alias("i")]
    nodes = vectors.groupBy(*same).agg(F.min(F.struct("id", "v")).alias("first")).select("first.id", "first.v")
    ids = vectors.select("id", *same).distinct()
    order = Window.partitionBy("h", "i").orderBy("id")
    ranked = ids.withColumn("k", F.row_number().over(order)).where(F.col("k") <= copies).withColumn("node", F.min("id").over(order))
    return nodes.withColumnRenamed("id", "node"), ranked.select("node", "id")


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` of all vectors but null, zero and non-finite ones and those whose length is not the most common one."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where("id is not null and v is not null")
    rows = rows.where("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0))


def of_length_one(v: np.ndarray) -> np.ndarray:
    exact = v.astype(np.float64)
    return (exact / np.linalg.norm(exact, axis=1)[:, None]).astype(np.float32)


def keep_nearest(to: np.ndarray, near: np.ndarray, a: np.ndarray, b: np.ndarray, found: np.ndarray) -> int:
    """Put links from ``a`` to ``b`` into the table of each node's nearest, if they are nearer; returns how many were new."""
    better = found > near[a, -1]
    a, b, found = a[better], b[better], found[better]
    first = np.unique(a * len(to) + b, return_index=True)[1]
    first = first[(to[a[first]] != b[first, None]).all(axis=1)]
    if not len(first):
        return 0
    first = first[np.lexsort((-found[first], a[first]))]
    a, b, found = a[first], b[first], found[first]
    starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
    sizes = np.diff(np.append(starts, len(a)))
    place, row = np.arange(len(a)) - np.repeat(starts, sizes), np.repeat(np.arange(len(starts)), sizes)
    few = place < to.shape[1]
    rows, shape = a[starts], (len(starts), to.shape[1])
    new_to, new_near = np.full(shape, -1), np.full(shape, -2, np.float32)
    new_to[row[few], place[few]], new_near[row[few], place[few]] = b[few], found[few]
    both = np.concatenate([near[rows], new_near], axis=1)
    best = np.argsort(-both, axis=1, kind="stable")[:, : to.shape[1]]
    near[rows] = np.take_along_axis(both, best, axis=1)
    to[rows] = np.take_along_axis(np.concatenate([to[rows], new_to], axis=1), best, axis=1)
    return int(((best >= to.shape[1]) & (near[rows] > -2)).sum())


def sides(unit: np.ndarray, rows: np.ndarray, crowd: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """``rows`` in groups of at most ``crowd``, halved by random planes."""
    if len(rows) <= crowd:
        yield rows
        return
    rows = rows[np.argsort(unit[rows] @ rng.normal(size=unit.shape[1]).astype(np.float32), kind="stable")]
    for half in np.array_split(rows, 2):
        yield from sides(unit, half, crowd, rng)


def members(to: np.ndarray, near: np.ndarray, around: int) -> np.ndarray:
    """Each node and the ``around`` nearest that it links to or that link to it, -1 where there are fewer."""
    a, k = np.nonzero(to >= 0)
    b, s = to[a, k], near[a, k]
    ends = np.unique(np.concatenate([a * len(to) + b, b * len(to) + a]), return_index=True)
    one, other, s = ends[0] // len(to), ends[0] % len(to), np.concatenate([s, s])[ends[1]]
    order = np.lexsort((-s, one))
    one, other = one[order], other[order]
    place = np.arange(len(one)) - np.searchsorted(one, one)
    table = np.full((len(to), around + 1), -1)
    table[:, 0] = np.arange(len(to))
    few = place < around
    table[one[few], place[few] + 1] = other[few]
    return table


def descend(unit: np.ndarray, links: int = 30, around: int = 40, settled: float = 0.001, trees: int = 8, crowd: int = 512, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """About the ``links`` nearest rows of each row of ``unit``, nearest first (-1: none), and their cosines.

    After ``trees`` comparisons in groups of ``crowd``, the ``around`` nearest in either direction of every
    row are compared with one another, until at most a share of ``settled`` of the links is new.
    """
    rng, n = np.random.default_rng(seed), len(unit)
    k = max(1, min(links, n - 1))
    to, near = np.full((n, k), -1), np.full((n, k), -2, np.float32)
    for _ in range(trees if n > crowd else 1):
        for rows in sides(unit, np.arange(n), crowd, rng):
            close = unit[rows] @ unit[rows].T
            np.fill_diagonal(close, -3)
            best = np.argpartition(-close, min(k, len(rows)) - 1, axis=1)[:, :k]
            found = np.take_along_axis(close, best, axis=1)
            keep_nearest(to, near, np.repeat(rows, best.shape[1]), rows[best].ravel(), found.ravel())
    while n > crowd:
        new, groups = 0, members(to, near, around)
        for i in range(0, n, 1024):
            group = groups[i : i + 1024]
            v = unit[group]
            close = v @ v.transpose(0, 2, 1)
            least = np.where(group < 0, 3, near[group, -1])
            g, x, y = np.nonzero((close > least[:, :, None]) & (group[:, None, :] >= 0) & (group[:, :, None] != group[:, None, :]))
            new += keep_nearest(to, near, group[g, x], group[g, y], close[g, x, y])
        if new <= settled * to.size:
            break
    return to, near


def walk(q: np.ndarray, start: np.ndarray, unit: np.ndarray, to: np.ndarray, beam: int, guides: int = 256, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest rows of ``unit`` (-1: none) that each query ``q`` finds along the links ``to``, and their cosines.

    A query begins at ``start``, or if that is -1 at the nearest of ``guides`` fixed rows.  It follows the links of the
    nearest few rows not yet followed, until all among the best are.
    """
    each = np.arange(len(q))[:, None]
    fixed = np.linspace(0, len(unit) - 1, min(guides, len(unit))).astype(np.int64)
    first = np.where(start >= 0, start, fixed[np.argmax(q @ unit[fixed].T, axis=1)])
    best, near = np.full((len(q), beam), -1), np.full((len(q), beam), -2, np.float32)
    best[:, 0], near[:, 0] = first, np.einsum("nd,nd->n", q, unit[first])
    seen, open_ = np.zeros((len(q), len(unit) + 1), bool), best >= 0
    seen[:, -1], seen[each[:, 0], first] = True, True
    while open_.any():
        at = np.argsort(~open_, axis=1, kind="stable")[:, :step]
        reached = np.where(np.take_along_axis(open_, at, axis=1)[:, :, None], to[np.take_along_axis(best, at, axis=1)], -1).reshape(len(q), -1)
        np.put_along_axis(open_, at, False, axis=1)
        reached = np.sort(reached, axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
        reached[seen[each, reached]] = -1
        seen[each, reached] = True
        row, column = np.nonzero(reached >= 0)
        found = np.full(reached.shape, -2, np.float32)
        found[row, column] = np.einsum("nd,nd->n", q[row], unit[reached[row, column]])
        all_near = np.concatenate([near, found], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near = np.take_along_axis(all_near, order, axis=1)
        best = np.take_along_axis(np.concatenate([best, reached], axis=1), order, axis=1)
        open_ = np.take_along_axis(np.concatenate([open_, reached >= 0], axis=1), order, axis=1)
    return best, near


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def shard_of(nodes: DataFrame, size: int) -> tuple[Column, int]:
    """The shard of each ``node``, and how many there are for shards of about ``size`` nodes."""
    shards = max(1, math.ceil(nodes.count() / size))
    return F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"), shards


def build_graph(nodes: DataFrame, size: int = SHARD, **how: float) -> DataFrame:
    """``a``, ``b``, ``near``: about the nearest neighbours of every node within its shard.

    ``nodes`` has ``node`` and ``unit``, a vector; ``how`` is passed to ``descend``.
    """

    def links(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        node = shard["node"].to_numpy()
        to, near = descend(of_length_one(matrix(shard["unit"].chunk(0))), **how)
        a, k = np.nonzero(to >= 0)
        return pa.table({"a": node[a], "b": node[to[a, k]], "near": near[a, k]})

    return nodes.select(shard_of(nodes, size)[0].alias("shard"), "node", "unit").groupBy("shard").applyInArrow(links, LINK)


def search_shards(linked: bool, beam: int, keep: int, at_once: int = 512) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows (shard, query, node, unit, links) with each shard's nodes before its queries: what these find in it.

    Rows without ``query`` are nodes.  If not ``linked``, the links are made here.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            shard, asks = batch["shard"].to_numpy(), batch["query"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (asks[1:] != asks[:-1])) + 1
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shard)]):
                if j > i:
                    yield int(shard[i]), bool(asks[i]), batch.slice(i, j - i)

    def graph(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        node, v = np.concatenate([r["node"].to_numpy() for r in rows]), np.concatenate([matrix(r["unit"]) for r in rows])
        order = np.argsort(node)
        node, v = node[order], v[order]
        unit = of_length_one(v)
        if not linked:
            return node, v, unit, descend(unit)[0]
        lists = [x for r in rows for x in r["links"].to_pylist()]
        to = np.full((len(node), max(1, *(len(x or []) for x in lists))), -1)
        for i, at in enumerate(order.tolist()):
            ends = np.array(lists[at] or [], np.int64)
            ends = np.searchsorted(node, ends[np.isin(ends, node)])
            to[i, : len(ends)] = ends
        return node, v, unit, to

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, made = None, [], None
        for shard, asks, part in parts(batches):
            if shard != now:
                now, rows, made = shard, [], None
            if not asks:
                rows.append(part)
                continue
            if not rows:
                continue
            made = made or graph(rows)
            node, v, unit, to = made
            for i in range(0, part.num_rows, at_once):
                some = part.slice(i, at_once)
                own, start = matrix(some["unit"]), some["node"].to_numpy()
                at = np.minimum(np.searchsorted(node, start), len(node) - 1)
                best = walk(of_length_one(own), np.where(node[at] == start, at, -1), unit, to, beam)[0][:, :keep]
                q, k = np.nonzero(best >= 0)
                a, b = own[q].astype(np.float64), v[best[q, k]].astype(np.float64)
                near = np.einsum("nd,nd->n", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
                yield pa.RecordBatch.from_arrays([some["query"].take(pa.array(q)), pa.array(node[best[q, k]]), pa.array(near)], ["query", "node", "near"])

    return run


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame | None = None, beam: int = 96, keep: int | None = None, size: int = SHARD) -> DataFrame:
    """``query``, ``node``, ``near``: the ``keep`` (default: ``beam``) nearest nodes that greedy search finds in each shard.

    ``queries`` has ``query``, ``start`` (a node to begin at in its shard) and ``q`` (a vector).  ``graph`` has links as made by
    ``build_graph`` from these ``nodes``; without it, each shard's links are made where they are searched,
    and need not be stored.  ``near`` is the cosine in double precision.
    """
    shard, shards = shard_of(nodes, size)
    lists = F.lit(None).cast("array<long>").alias("links")
    rows = nodes.select(shard.alias("shard"), F.lit(None).cast("long").alias("query"), "node", "unit", lists)
    if graph is not None:
        ends = graph.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("links"))
        rows = rows.drop("links").join(ends, "node", "left").select("shard", "query", "node", "unit", "links")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "query", F.col("start").alias("node"), F.col("q").alias("unit"), lists)
    dealt = rows.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", F.col("query").isNotNull())
    return dealt.mapInArrow(search_shards(graph is not None, beam, keep or beam), "query long, node long, near double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` nearest found for each query.

    ``is_query`` selects the queries; in it, ``id`` stands for the id of a row.  A query is not its own
    neighbour, but vectors equal to it are.  Ties go to the smaller id.  With fewer vectors
    than asked for, all are returned.
    """
    rows = usable(vectors, id_col, vector_col)
    nodes, ids = nodes_of(rows, count + 1)
    queries = rows.where(is_query).groupBy("id").agg(F.min("v").alias("q")).select(F.col("id").alias("query"), F.col("id").alias("start"), "q")
    found = search(queries, cut(nodes.withColumnRenamed("v", "unit")), keep=2 * count + 1)
    nearest = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    found = cut(found.withColumn("k", F.row_number().over(nearest)).where(F.col("k") <= 2 * count + 1).drop("k"))
    scored = found.join(ids, "node").where("id != query").groupBy("query", "id").agg(F.max("near").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
