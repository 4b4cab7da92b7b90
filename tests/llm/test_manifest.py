"""Merkle manifest against a plain tree over small made-up tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from workwarrant.llm import manifest as m


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(level):
    """Root of some hashes, and for each the (before, after) of every run on its way."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for way, i in zip(ways, at):
            way.append(("".join(runs[i // 16][: i % 16]), "".join(runs[i // 16][i % 16 + 1 :])))
        level, at = [digest("".join(r)) for r in runs], [i // 16 for i in at]
    return level[0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "b": 1, "é": 256, "a": 300}, {str(i): 1 + i % 3 for i in range(40)}, {"x": 4100, "y": 16}])
def test_same_as_plain_tree(spark, sizes):
    rows = [(i, g, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    got = m.manifest(spark.createDataFrame(rows, "id long, g string, hash string"), "g", ["id"])
    got = {(r.g, r.id): r for r in got.withColumn("folded", m.fold(F.col("hash"), F.col("siblings"))).collect()}
    trees = {g: climb([digest(f"{g}{i}") for i in range(n)]) for g, n in sizes.items()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    root, ways = climb([trees[g][0] for g in groups])
    assert len(got) == len(rows)
    for g, way in zip(groups, ways):
        for i in range(sizes[g]):
            r = got[g, i]
            assert (r.subroot, r.root, r.folded) == (trees[g][0], root, root)
            assert [tuple(s) for s in r.siblings] == trees[g][1][i] + way


def test_row_hash_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, "é", "", None)], "a long, b string, c string, d string")
    assert row.select(m.row_hash(*[F.col(c) for c in "abcd"])).first()[0] == digest("1:72:é0:-")


def test_repeated_and_null_rows_and_other_columns(spark):
    rows = [(1, "a", digest("x"), 5), (1, "a", digest("x"), 5), (None, "a", digest("y"), 6)]
    leaves = spark.createDataFrame(rows, "id long, g string, hash string, root_id int").withColumnRenamed("root_id", "n")
    got = m.manifest(leaves, "g", ["id"]).collect()
    root = digest(digest("y") + digest("x") * 2)
    assert sorted((r.n, r.root) for r in got) == [(5, root), (5, root), (6, root)]
    assert m.manifest(leaves.limit(0), "g", ["id"]).collect() == []


def test_changed_row_leads_to_another_root(spark):
    rows = m.manifest(spark.createDataFrame([(i, "a", digest(str(i))) for i in range(20)], "id long, g string, hash string"), "g", ["id"])
    folded = rows.select("root", m.fold(F.sha2(F.lit("changed"), 256), F.col("siblings")).alias("folded")).collect()
    assert all(r.root != r.folded for r in folded)
