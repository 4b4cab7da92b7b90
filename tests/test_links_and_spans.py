"""Chains of corrections, merged spans and new ids against plain computations on random rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from workwarrant.operators.chains import follow_links
from workwarrant.operators.intervals import islands
from workwarrant.operators.numbering import with_new_ids
from workwarrant.plans import signoff

DAY = dt.date(2024, 1, 1)


def plain_end(links, at):
    steps = 0
    while at in links and links[at] is not None and steps <= len(links):
        at, steps = links[at], steps + 1
    return (at, steps) if at in links and steps <= len(links) else None


def test_chains_circles_and_lost_links(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 400)
    links = {i: rng.choice([None, rng.choice(ids), rng.choice(ids), 20_000]) for i in ids}
    links |= {30_000 + k: 30_001 + k for k in range(70)} | {30_070: None} | {40_000: 40_001, 40_001: 40_000, 40_002: 40_000, 40_003: 40_003}
    rows = spark.createDataFrame(list(links.items()), "id long, next long")
    got = {r.id: (r.end, r.steps) for r in follow_links(rows.unionByName(rows.limit(50))).collect()}
    want = {i: plain_end(links, i) for i in links}
    assert got == {i: e for i, e in want.items() if e} and want[30_000] == (30_070, 70) and want[40_002] is None


def test_every_record_is_answered_for(spark):
    rows = [(1, "a", 2), (2, "b", None), (3, None, 9), (4, "d", 4)]
    records = spark.createDataFrame(rows, "acknowledgment_id long, document_ref string, superseded_by long")
    got = sorted(tuple(r) for r in signoff.acknowledgment_standing(records).collect())
    assert got == [(1, "a", 2, 1), (2, "b", 2, 0), (3, None, None, None), (4, "d", None, None)]


def test_islands_cover_the_same_days(spark):
    rng = random.Random(5)
    spans = [(k, rng.randrange(60), rng.choice([None, *range(60)])) for k in "abcd" for _ in range(9)] + [("e", 5, 5), ("f", 9, 3)]
    day = lambda n: None if n is None else DAY + dt.timedelta(n)
    rows = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in spans], "k string, a date, b date")
    got = islands(rows, ["k"], F.col("a"), F.col("b")).collect()
    covers = lambda a, b, n: a <= day(n) and (b is None or b > day(n))
    for key in "abcdef":
        own = [r for r in got if r.k == key]
        for n in range(70):
            held = any(covers(day(a), day(b), n) for k, a, b in spans if k == key)
            assert sum(covers(r.held_from, r.held_until, n) for r in own) == held
        assert all(x.held_until != y.held_from for x in own for y in own)


def test_new_ids_follow_the_used_ones(spark):
    rows = spark.range(1000).repartition(7).withColumnRenamed("id", "value")
    assert sorted(r.n for r in with_new_ids(rows, 41, "n").collect()) == list(range(42, 1042))
    assert with_new_ids(rows.limit(0), 41, "n").count() == 0
