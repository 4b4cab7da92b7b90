"""Distributed ranks and quantiles against sorted lists."""

import random

from pyspark.sql import functions as F

from workwarrant.operators.ranks import exact_quantiles, with_below


def plain_quantile(values, share):
    at = (len(values) - 1) * share
    low = int(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def test_quantiles_equal_those_of_sorted_values(spark):
    rng = random.Random(3)
    features = {
        "spread": [rng.gauss(0, 50) for _ in range(777)],
        "one value has a third of all rows": [4.0] * 300 + [float(rng.randrange(40)) for _ in range(600)],
        "two": [1.0, 2.0],
        "single": [7.5],
        "with nulls": [None, 3.0, None, 1.0, 2.0],
    }
    rows = [(name, v) for name, values in features.items() for v in values] + [("only nulls", None)]
    rng.shuffle(rows)
    got = {r.feature: r for r in exact_quantiles(spark.createDataFrame(rows, "feature string, v double")).collect()}
    assert set(got) == set(features)
    for name, values in features.items():
        values = sorted(v for v in values if v is not None)
        assert (got[name].low, got[name].high) == (values[0], values[-1])
        assert len(got[name].q) == 11
        assert all(abs(q - plain_quantile(values, i / 10)) < 1e-9 for i, q in enumerate(got[name].q))


def test_sum_of_all_rows_before(spark):
    rows = spark.range(500).select(F.col("id"), (F.col("id") % 7).alias("n"))
    got = {r.id: r.below for r in with_below(rows, ["id"], "n", partitions=9).collect()}
    assert got == {i: sum(j % 7 for j in range(i)) for i in range(500)}


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "feature string, v double")).count() == 0
