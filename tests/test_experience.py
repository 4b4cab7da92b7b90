"""Experience, credential counts and daily percentages against plain Python over the small and the odd extract."""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import data_dir, duck
from plain_experience import Experience

from workwarrant import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def plain(folder):
    return Experience(duck(folder))


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_days_worked_and_credentials_used(spark, folder, plain):
    assert rows(queries.worked_days(spark, folder)) == plain.presence
    assert rows(queries.exercised_credentials(spark, folder)) == {(*p, plain.people[p[0]]) for p in plain.practice}


def test_first_times(spark, folder, plain):
    key = lambda n: (n["employee_id"], n["work_date"], n["work_center_id"], n["qualification_id"])
    assert rows(queries.first_time_at_work_center(spark, folder)) == {(*key(n), plain.new_to_center(n)) for n in plain.needs}
    known = [n for n in plain.needs if n["employee_id"] in plain.people]
    assert rows(queries.first_time_performing(spark, folder)) == {(*key(n), plain.new_to_task(n)) for n in known}


def test_counts_of_credentials_per_person(spark, folder):
    names = {r.qualification_id: r.name for r in spark.read.parquet(f"{folder}/qualification.parquet").collect()}
    roster = defaultdict(list)
    for r in queries.site_roster(spark, folder).filter("is_regulated").collect():
        roster[r.employee_id].append((r.qualification_id, r.qualification_state in ("CURRENT", "EXPIRING")))
    got = {r.employee_id: (r.required_count, r.held_count, r.missing_list) for r in queries.credential_counts(spark, folder).collect()}
    lacking = lambda own: ", ".join(sorted({names[q].strip() for q, held in own if not held})) or None
    assert got == {who: (len(own), sum(held for _, held in own), lacking(own)) for who, own in roster.items()}
