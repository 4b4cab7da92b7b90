"""Nearest neighbours: recall against brute force, ties, copies and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from workwarrant.llm import neighbours as n

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    v = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 24))).astype(np.float32)
    v[100:400] = v[100]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0])]
    got = n.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0).collect()
    unit = v.astype(np.float64) / np.linalg.norm(v.astype(np.float64), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        near = unit @ unit[q]
        near[q] = -2
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(abs(near[i] - s) < 1e-9 for _, i, s in own)
        hits += sum(s >= np.sort(near)[-5] - 1e-9 for _, _, s in own)
    assert hits >= 0.9 * 5 * 60 and {r.query_id for r in got} == set(range(0, 3000, 50))
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 200] == [100, 101, 102, 103, 104]


def test_a_vector_far_from_all_others_still_finds_its_nearest(spark):
    rng = np.random.default_rng(2)
    v = np.array([1.0] + [0.0] * 7) + 0.05 * rng.normal(size=(700, 8))
    v[650] = -v[0]
    got = n.nearest_neighbours(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA), F.col("id") == 650).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]


def test_copies_of_one_row_count_once(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.0])] * 8 + [(2, [1.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 1.0])]
    got = n.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0, count=3).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == [1, 2, 3]


def test_search_goes_on_while_it_gets_nearer(spark):
    angle = np.linspace(0, np.pi / 2, 30)
    nodes = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(angle)], "node long, unit array<float>")
    graph = spark.createDataFrame([(i, i + 1, 0.9) for i in range(29)], n.LINK)
    queries = spark.createDataFrame([(7, 0, [0.0, 1.0])], "query long, start long, q array<float>")
    assert 29 in {r.node for r in n.search(queries, nodes, graph, beam=4).collect()}


def test_a_query_finds_its_nearest_in_every_shard(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(900, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "node long, unit array<float>")
    queries = nodes.where("node < 20").selectExpr("node as query", "node as start", "unit as q")
    got = n.search(queries, nodes, keep=6, size=100).collect()
    unit = v.astype(np.float64) / np.linalg.norm(v.astype(np.float64), axis=1)[:, None]
    for q in range(20):
        found = sorted(((-r.near, r.node) for r in got if r["query"] == q))[:6]
        assert [i for _, i in found] == np.argsort(-(unit @ unit[q]), kind="stable")[:6].tolist()
    assert len(got) == 20 * 9 * 6


def test_nearly_equal_vectors_are_linked_to_their_nearest(spark):
    rng = np.random.default_rng(3)
    v = 1 + 0.01 * rng.normal(size=(3000, 24))
    unit = (v / np.linalg.norm(v, axis=1)[:, None]).astype(np.float32)
    graph = n.build_graph(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(unit)], "node long, unit array<float>"), trees=2, crowd=32)
    links = {}
    for r in graph.where("a % 15 = 0").collect():
        links.setdefault(r.a, set()).add(r.b)
    hits = 0
    for a, found in links.items():
        away = ((v / np.linalg.norm(v, axis=1)[:, None] - v[a] / np.linalg.norm(v[a])) ** 2).sum(axis=1)
        away[a] = 9
        hits += len(found & set(np.argsort(away)[:5].tolist()))
    assert len(links) == 200 and hits >= 0.95 * 5 * 200


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], SCHEMA)
    assert [(r.rank, r.vec_id) for r in n.nearest_neighbours(few, F.col("id") == 0).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert n.nearest_neighbours(few.where("false"), F.col("id") == 0).count() == 0
