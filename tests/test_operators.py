"""Generic operators: survivor per key, rule split, upserts, exact stratified split, PSI."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workwarrant.operators.dedupe import Order, first_per_key
from workwarrant.operators.quality import Rule, quality_split
from workwarrant.operators.versioned import insert_if_absent, keyed_upsert
from workwarrant.plans.lapse import psi_of

ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30))
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, t string")
    got = {tuple(r) for r in first_per_key(df, ["k"], [Order("v", descending=True, nulls_first=True)]).collect()}

    def sort_key(r):
        # NULL v first, then larger v, then t ascending with NULL last
        return (r[1] is not None, -(r[1] or 0), r[2] is None, r[2] or "")

    want = set()
    for k in {r[0] for r in rows}:
        want.add(sorted([r for r in rows if r[0] == k], key=sort_key)[0])
    assert got == want


def test_first_per_key_collapses_copies(spark):
    rows = [("a", 1)] * 50 + [("a", 2), ("b", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = first_per_key(df, ["k"], [Order("v")]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [("a", 1), ("b", 3)]


def test_quality_split_counts_and_null_rules(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (-1,)], "v int")
    split = quality_split(df, [Rule("positive", F.col("v") > 0), Rule("small", F.col("v") < 3, "warn")])
    assert split.kept.count() == 2
    assert {r.failed_rule for r in split.rejected.collect()} == {"positive"}
    counts = {r.rule: r.violations for r in split.counts.collect()}
    assert counts == {"positive": 2, "small": 2}


def test_keyed_upsert_is_idempotent(spark):
    base = spark.createDataFrame([("k1", 1, "old"), ("k2", 1, "keep")], "k string, ver int, v string")
    change = spark.createDataFrame([("k1", 2, "new"), ("k3", 1, "ins")], "k string, ver int, v string")
    once = keyed_upsert(base, change, ["k"], versions=["ver"])
    twice = keyed_upsert(once, change, ["k"], versions=["ver"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [("k1", 2, "new"), ("k2", 1, "keep"), ("k3", 1, "ins")]
    stale = spark.createDataFrame([("k1", 1, "stale")], "k string, ver int, v string")
    assert keyed_upsert(once, stale, ["k"], versions=["ver"]).filter("k = 'k1'").first().v == "new"


def test_insert_if_absent_never_changes_base(spark):
    base = spark.createDataFrame([("k1", "a")], "k string, v string")
    new = spark.createDataFrame([("k1", "b"), ("k2", "c")], "k string, v string")
    out = insert_if_absent(base, new, ["k"])
    assert sorted(map(tuple, out.collect())) == [("k1", "a"), ("k2", "c")]
    again = insert_if_absent(out, new, ["k"])
    assert again.count() == 2


def test_psi_zero_on_identical_and_positive_on_shift(spark):
    base = spark.createDataFrame([("f", float(i % 50)) for i in range(500)], "feature string, v double")
    shifted = spark.createDataFrame([("f", float(i % 50) + 30) for i in range(500)], "feature string, v double")
    same = psi_of(base, base).first().psi
    moved = psi_of(base, shifted).first().psi
    assert abs(same) < 1e-12
    assert moved > 0.25


def test_dates_are_dates(spark):
    df = spark.createDataFrame([("a", dt.date(2025, 1, 1))], "k string, d date")
    out = first_per_key(df, ["k"], [Order("d", descending=True)])
    assert out.first().d == dt.date(2025, 1, 1)


def test_auc_matches_pairwise_brute_force(spark):
    import random

    from workwarrant.plans.lapse import metrics_of

    rng = random.Random(3)
    rows = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "y boolean, p double")
    got = metrics_of(df, label="y", p="p", partitions=7).first()
    pos = [p for y, p in rows if y]
    neg = [p for y, p in rows if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert abs(got.roc_auc - wins / (len(pos) * len(neg))) < 1e-12
    tp = sum(1 for y, p in rows if y and p > 0.5)
    fp = sum(1 for y, p in rows if not y and p > 0.5)
    assert (got.tp, got.fp) == (tp, fp)
