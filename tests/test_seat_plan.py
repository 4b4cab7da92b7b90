"""Training places against one person after another in order of need, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from workwarrant.plans.seat_plan import give_places


@pytest.mark.parametrize("seed", range(4))
def test_same_as_one_after_another(spark, seed):
    rng = random.Random(seed)
    day = lambda n: dt.date(2025, 10, 1) + dt.timedelta(n)
    sessions = [(i, rng.choice("QR"), rng.choice(["A", "B", None]), day(rng.randrange(6)), rng.choice([0, 1, 2, 3, 5])) for i in range(14)]
    sessions += [(90, "R", "B", day(9), None)]
    needs = [(f"p{i}", q, rng.choice(["A", "B", "C", None]), rng.randrange(10_000) * 100 + i) for i in range(30) for q in "QRS"]
    free, want = {s[0]: s[4] for s in sessions}, {}
    for who, credential, location, _ in sorted(needs, key=lambda n: n[3]):
        fits = [(s[3], s[0]) for s in sessions if s[1] == credential and (s[2] is None or s[2] == location) and free[s[0]] != 0]
        starts, session = min(fits, default=(None, None))
        want[who, credential] = session, starts
        if session is not None and free[session] is not None:
            free[session] -= 1
    plan = give_places(spark.createDataFrame(needs, "employee_id string, qualification_id string, location string, need long"),
                       spark.createDataFrame(sessions, "session_id long, qualification_id string, location string, starts_on date, free int"))
    assert {(r.employee_id, r.qualification_id): (r.session_id, r.starts_on) for r in plan.collect()} == want


def test_work_does_not_grow_with_the_number_of_sessions(spark):
    sessions = [(i, "Q", None, dt.date(2025, 10, 1) + dt.timedelta(i), 1) for i in range(60)]
    needs = [(f"p{i}", "Q", "A", i) for i in range(80)]
    tracker, group = spark.sparkContext.statusTracker(), "places one after another"
    spark.sparkContext.setJobGroup(group, group)
    plan = give_places(spark.createDataFrame(needs, "employee_id string, qualification_id string, location string, need long"),
                       spark.createDataFrame(sessions, "session_id long, qualification_id string, location string, starts_on date, free int"))
    assert {r.need: r.session_id for r in plan.collect()} == {i: i if i < 60 else None for i in range(80)}
    assert len(tracker.getJobIdsForGroup(group)) < 40
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
