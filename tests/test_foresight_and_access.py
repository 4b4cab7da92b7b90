"""Gaps ahead, cover that runs out, changed verdicts and viewers' reports against day-by-day and row-by-row versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from workwarrant import queries
from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.plans import  questions
from workwarrant.plans.network import coverage_depth
from workwarrant.sources.extracts import Extracts

NEXT = DEFAULT_AS_OF + dt.timedelta(1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def x(request, spark, data_root):
    return Extracts(spark, str(data_root / request.param))


@pytest.fixture(scope="module")
def holdings(x):
    found = defaultdict(list)
    for r in x.holdings.collect():
        found[r.employee_id, r.qualification_id].append(r)
    return found


def held(rows, day):
    return any(r.issued_on <= day and (r.expires_on is None or r.expires_on > day) and (r.revoked_on is None or r.revoked_on > day) for r in rows)


def test_credentials_that_run_out_before_a_shift(x, holdings):
    people = {r.id: r for r in x.active_people.collect()}
    gaps = defaultdict(set)
    for r in queries.requirement_for_shift(x.spark, x.folder).filter(F.col("work_date") > DEFAULT_AS_OF).collect():
        own = holdings.get((r.employee_id, r.qualification_id), [])
        if r.employee_id in people and held(own, DEFAULT_AS_OF) and not held(own, r.work_date):
            gaps[r.employee_id, r.qualification_id].add((r.work_date, r.work_center_id))
    want = {(*k, people[k[0]].locationname, people[k[0]].supvid, min(v)[0], (min(v)[0] - DEFAULT_AS_OF).days, len(v)) for k, v in gaps.items()}
    assert {tuple(r) for r in queries.lapse_before_shift(x.spark, x.folder).collect()} == want


def test_cover_that_runs_out(x, holdings):
    scope = {r.qualification_id: r.scope for r in x.qualification.collect()}
    people = defaultdict(list)
    for r in x.active_people.collect():
        people[r.locationname].append(r.id)
    got = {(r.location, r.qualification_id): tuple(r)[2:] for r in queries.cover_runout(x.spark, x.folder).collect()}
    wanted = coverage_depth(x).filter("is_regulated").collect()
    assert set(got) == {(r.location, r.qualification_id) for r in wanted}
    for (location, credential), found in got.items():
        own = {p: [h for h in holdings.get((p, credential), []) if scope[credential] == "PORTABLE" or h.scoped_to in (None, location)]
               for p in (people[location] if location else [])}
        days = sorted({DEFAULT_AS_OF} | {d for rows in own.values() for h in rows for d in (h.issued_on, h.expires_on, h.revoked_on) if d and d > DEFAULT_AS_OF})
        holders = {d: sorted(p for p, rows in own.items() if held(rows, d)) for d in days}
        none = next((d for d in days if not holders[d]), None)
        last = min(p for p, rows in own.items() if held(rows, none - dt.timedelta(1))) if none and none > DEFAULT_AS_OF else None
        assert found == (len(holders[DEFAULT_AS_OF]), next((d for d in days if len(holders[d]) <= 1), None), none, last)


def test_people_named_in_questions(spark):
    from types import SimpleNamespace

    people = [("1", " Ann  Lee", "A"), ("2", "ann lee", "B"), ("3", "Zoë O'Hara", "A"), ("4", "Lee", None), ("5", None, "A"), ("6", "Bo Ek-Lund", "B"), ("7", "J. Roe Jr.", "B")]
    x = SimpleNamespace(people=spark.createDataFrame(people, "id string, name string, locationname string"))
    asked = {
        "file of ANN\n LEE, please": (3, "1"),  # two of that name, and Lee
        "Zoë O'Hara and Zoë O'Hara": (1, "3"),
        "Zoe O'Hara, Zoë O Hara, Bo Ek Lund, xLee, Lee2": None,
        "(Bo Ek-Lund)": (1, "6"),
        "is J. Roe Jr. in?": (1, "7"),
        "  ": None,
        None: None,
    }
    rows = spark.createDataFrame([(i, "3", q) for i, q in enumerate(asked)] + [(90, "nobody", "ann lee"), (91, "4", "ann lee")], "question_id long, asked_by string, question string")
    got = {r.question_id: (r.people_named, r.employee_id) for r in questions.question_person_link(x, rows).collect()}
    assert got == {i: a for i, a in enumerate(asked.values()) if a} | {90: (3, None), 91: (3, None)}
