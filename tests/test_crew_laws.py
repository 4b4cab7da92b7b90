"""Laws of the crew plan on the small extract: eligible, conflict-free, supervised, maximal."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from workwarrant.plans import crew
from workwarrant.sources.extracts import Extracts


@pytest.fixture(scope="module")
def inputs(spark):
    return crew._inputs(Extracts(spark, data_dir("sf0.01")), crew.DEFAULT_AS_OF)


@pytest.fixture(scope="module", params=["by pairs", "by groups"])
def parts(spark, inputs, request):
    seats, pool, eligible, sups = inputs
    if request.param == "by pairs":
        plan = crew.assign(eligible, sups, pool)
    else:
        plan, hopes = crew.staff(Extracts(spark, data_dir("sf0.01")), seats, pool)
        coverable = {(r.work_date, r.seat_id) for r in hopes.filter("candidates > 0").collect()}
        assert coverable == {(r.work_date, r.seat_id) for r in eligible.select("work_date", "seat_id").distinct().collect()}
    return {
        "seats": seats.collect(),
        "pool": pool.collect(),
        "eligible": eligible.collect(),
        "sups": sups.collect(),
        "plan": plan.collect(),
        "summary": crew.summary_of(seats, plan, eligible).collect(),
    }


def test_performer_pairs_are_eligible(parts):
    eligible = {(r.work_date, r.seat_id, r.employee_id): r.first_time for r in parts["eligible"]}
    for p in parts["plan"]:
        assert (p.work_date, p.seat_id, p.performer) in eligible


def test_no_worker_twice_a_day(parts):
    seen = set()
    for p in parts["plan"]:
        for who in [p.performer, p.supervisor]:
            if who is None:
                continue
            assert (p.work_date, who) not in seen
            seen.add((p.work_date, who))


def test_supervisor_exactly_when_first_time(parts):
    eligible = {(r.work_date, r.seat_id, r.employee_id): r.first_time for r in parts["eligible"]}
    sups = {(r.work_date, r.seat_id, r.employee_id) for r in parts["sups"]}
    for p in parts["plan"]:
        first = eligible[(p.work_date, p.seat_id, p.performer)]
        assert (p.supervisor is not None) == first
        if first:
            assert p.supervisor != p.performer
            assert (p.work_date, p.seat_id, p.supervisor) in sups


def test_plan_is_maximal(parts):
    busy = {(p.work_date, w) for p in parts["plan"] for w in (p.performer, p.supervisor) if w}
    covered = {(p.work_date, p.seat_id) for p in parts["plan"]}
    sups_by_seat = {}
    for r in parts["sups"]:
        sups_by_seat.setdefault((r.work_date, r.seat_id), set()).add(r.employee_id)
    for r in parts["eligible"]:
        key = (r.work_date, r.seat_id)
        if key in covered or (r.work_date, r.employee_id) in busy:
            continue
        if not r.first_time:
            pytest.fail(f"open seat {key} has free eligible worker {r.employee_id}")
        free_sups = {s for s in sups_by_seat.get(key, set()) if (r.work_date, s) not in busy} - {r.employee_id}
        assert not free_sups, f"open seat {key}: {r.employee_id} with free supervisor {free_sups}"


def test_summary_bounds(parts):
    for s in parts["summary"]:
        assert s.covered <= s.coverable <= s.seats
        assert s.covered + s.uncovered == s.seats


def test_first_time_flag_belongs_to_candidate(parts):
    firsts = {}
    for r in parts["eligible"]:
        firsts.setdefault((r.work_date, r.seat_id), set()).add(r.first_time)
    assert any(len(v) == 2 for v in firsts.values()), "some seat should have both new and experienced candidates"


def test_excluded_workers_never_assigned(spark):
    x = Extracts(spark, data_dir("sf0.001"))
    plan = crew.crew_assign(x)
    some = [r.performer for r in plan.limit(2).collect()]
    if not some:
        pytest.skip("no assignment at this scale")
    out = crew.crew_exclude(x, excluded=some)
    assert out.filter(F.col("performer").isin(some) | F.col("supervisor").isin(some)).count() == 0


def test_performers_who_need_each_other_fill_one_seat(spark):
    """Two seats, two people, each needing the other as supervisor (made up for the test)."""
    day = dt.date(2024, 1, 8)
    pairs = [(day, "s1", "P", True), (day, "s2", "Q", True)]
    eligible = spark.createDataFrame(pairs, "work_date date, seat_id string, employee_id string, first_time boolean")
    supervisors = spark.createDataFrame([(day, "s1", "Q"), (day, "s2", "P")], "work_date date, seat_id string, employee_id string")
    pool = spark.createDataFrame([(day, "P", 0.1), (day, "Q", 0.1)], "work_date date, employee_id string, risk double")
    plan = crew.assign(eligible, supervisors, pool).collect()
    assert len(plan) == 1 and {plan[0].performer, plan[0].supervisor} == {"P", "Q"}


def test_each_seat_is_filled_once_and_people_keep_their_own(parts):
    filled = [(p.work_date, p.seat_id) for p in parts["plan"]]
    assert len(filled) == len(set(filled))
    assert any(p.seat_id.endswith(f"|{p.performer}") for p in parts["plan"])


@pytest.mark.parametrize("pairs", [crew.crew_eligible, crew.crew_supervisors])
def test_pairs_are_not_shuffled(spark, pairs):
    plan = pairs(Extracts(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["nearest_substitute", "crew_exclude", "crew_uncovered_reason"])
def test_plans_need_no_pairs(spark, monkeypatch, name):
    monkeypatch.delattr(crew, "crew_eligible")
    monkeypatch.delattr(crew, "crew_supervisors")
    assert getattr(crew, name)(Extracts(spark, data_dir("sf0.001"))).columns
