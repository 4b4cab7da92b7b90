"""Largest inner products against brute force, with odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from workwarrant.llm import products as p

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, count):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64) for i, v in rows}
    found = []
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:count]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("options", [{}, {"size": 40, "width": 3}, {"at_once": 2}])
@pytest.mark.parametrize("spread", [0.0, 0.3, 1e6])
def test_same_as_brute_force(spark, options, spread):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(700, 20)) * np.exp(rng.normal(size=(700, 1)) * min(spread, 2)) * max(spread, 1)
    v[200:260] = v[200]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, [0.0] * 20), (1050, [1.0, 2.0]), (1051, [3.0, 1.0])]
    odd = [(2000, None), (2050, [float("nan")] * 20), (2100, [None] * 20), (2150, [float("inf")] + [0.0] * 19)]
    got = p.largest_products(p.whole_numbers(spark.createDataFrame(rows + odd, SCHEMA)), F.col("id") % 50 == 0, **options).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == plain(rows, 5)


def test_few_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-1.0, 0.0])]
    got = p.largest_products(p.whole_numbers(spark.createDataFrame(rows, SCHEMA)), F.col("id") % 50 == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 65536), (2, 2, -65536)]
    assert p.largest_products(p.whole_numbers(spark.createDataFrame([], SCHEMA)), F.col("id") % 50 == 0).collect() == []
