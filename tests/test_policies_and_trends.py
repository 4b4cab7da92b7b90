"""Policy assignment days, whole weeks and weekly roll-ups, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from workwarrant.plans import learning

PEOPLE = "id string, workforce string, deptname string, careerleveldescription string, jobentrydate date"


def test_policy_days_hold_until_the_next_cycle(spark):
    people = spark.createDataFrame(
        [("old", "PLANT", None, None, dt.date(2010, 1, 1)), ("new", "PLANT", None, None, dt.date(2024, 3, 10)),
         ("later", "PLANT", None, None, dt.date(2030, 1, 1)), ("office", "OFFICE", None, None, None)], PEOPLE)
    rules = spark.createDataFrame(
        [("YEARLY", "t", "COMPLIANCE", "DUE_DATE", "PLANT", None, 12, 10, None, None, dt.date(2020, 6, 15)),
         ("ONCE", "t", "COMPLIANCE", "DUE_DATE", "OFFICE", None, None, 10, None, None, dt.date(2021, 2, 1)),
         ("FREE", "t", "DEVELOPMENT", "ELECTIVE", "ALL_STAFF", None, None, 0, None, None, dt.date(2021, 2, 1))],
        learning.POLICY_SCHEMA)
    x = SimpleNamespace(spark=spark, active_people=people)

    def days(as_of):
        rows = learning.policy_assignment_expand(x, as_of, rules).collect()
        assert all(r.due_on - r.assigned_on == dt.timedelta(60) for r in rows)
        return {(r.policy_id, r.employee_id): r.assigned_on for r in rows}

    june = {("YEARLY", "old"): dt.date(2024, 6, 15), ("YEARLY", "new"): dt.date(2025, 3, 10), ("ONCE", "office"): dt.date(2021, 2, 1)}
    assert days(dt.date(2025, 3, 10)) == days(dt.date(2025, 6, 14)) == june
    assert days(dt.date(2025, 6, 15)) == june | {("YEARLY", "old"): dt.date(2025, 6, 15)}
