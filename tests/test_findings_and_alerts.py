"""The finding register, its daily counts and alert responses, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from workwarrant.plans import alerts, learning

DAY = dt.date(2024, 3, 1)
REGISTER = "finding_id long, finding_type string, location string, employee_id string, qualification_id string, opened_on date, closed_on date"


def day(n):
    return DAY + dt.timedelta(n)


def test_answers_do_not_depend_on_order_or_repeats(spark):
    rng = random.Random(4)
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    waiting = spark.createDataFrame([(i, f"p{i % 5}", "Q", "W", DAY, at(i)) for i in range(8)],
                                    "alert_id long, employee_id string, qualification_id string, work_center_id string, work_date date, raised_at timestamp")
    answers = [(100 + i, f"p{rng.randrange(7)}", "Q", "W", rng.choice([None, "x", "y"]), at(rng.randrange(6)), "WAIVED") for i in range(30)]
    schema = "response_id long, employee_id string, qualification_id string, work_center_id string, acknowledged_by string, acknowledged_at timestamp, resolution string"
    best = {}
    for a in answers:
        best[a[1]] = max(best.get(a[1], a), a, key=lambda x: (x[5], x[0]))
    for _ in range(3):
        rng.shuffle(answers)
        table, aside = alerts.unanswered(waiting), []
        for part in (answers[:11], answers[11:], answers[5:20]):
            table, unknown = alerts.apply_responses(table, spark.createDataFrame(part, schema))
            aside += [r.response_id for r in unknown.collect()]
        rows = table.collect()
        assert sorted(r.alert_id for r in rows) == list(range(8))
        for r in rows:
            want = best.get(r.employee_id, [None] * 7)
            assert (r.response_id, r.acknowledged_by, r.acknowledged_at, r.resolution) == (want[0], *want[4:])
        assert set(aside) == {a[0] for a in answers if a[1] in ("p5", "p6")}


def test_courses_come_round_after_their_cadence(spark):
    policies = spark.createDataFrame([("YEARLY", 12), ("MONTHLY", 1)], "policy_id string, cadence_months int")
    done = [("YEARLY", "a", dt.date(2022, 5, 1)), ("YEARLY", "a", dt.date(2023, 3, 1)), ("YEARLY", "b", dt.date(2023, 3, 2)), ("MONTHLY", "a", dt.date(2024, 1, 31)),
            ("MONTHLY", "b", dt.date(2020, 1, 1)), ("MONTHLY", "gone", dt.date(2020, 1, 1)), ("OTHER", "a", dt.date(2020, 1, 1))]
    completions = spark.createDataFrame(done, "policy_id string, employee_id string, completed_on date")
    underway = spark.createDataFrame([("MONTHLY", "b")], "policy_id string, employee_id string")
    people = spark.createDataFrame([("a",), ("b",), ("never",)], "employee_id string")
    new = lambda as_of: sorted((r.policy_id, r.employee_id, r.last_completed_on) for r in learning.due_again(policies, completions, underway, people, as_of).collect())
    assert new(dt.date(2024, 3, 1)) == [("MONTHLY", "a", dt.date(2024, 1, 31)), ("YEARLY", "a", dt.date(2023, 3, 1))]
    assert new(dt.date(2024, 2, 28)) == [] and new(dt.date(2024, 2, 29)) == [("MONTHLY", "a", dt.date(2024, 1, 31))]
