"""Answers that join or filter verdicts agree with the results they are taken from."""

from __future__ import annotations

from compare import data_dir

from workwarrant import queries


def test_first_time_hazardous_list_has_every_row_of_its_mart(spark):
    folder = data_dir("sf0.001")
    columns = ["location", "regulation_reference", "first_performance_status", "clearance"]
    listed = queries.first_time_hazardous_list(spark, folder).select(columns)
    mart = queries.gold_first_time_hazardous(spark, folder).select(columns)
    assert sorted(map(str, listed.collect())) == sorted(map(str, mart.collect()))


def test_audit_trail_covers_the_blocked_rows_of_the_plant(spark):
    folder = data_dir("sf0.001")
    columns = ["employee_id", "qualification_name", "reason"]
    trail = queries.audit_trail_not_cleared_at_plant(spark, folder)
    blocked = queries.not_cleared_at_plant(spark, folder).select(columns).collect()
    assert blocked
    assert {r.clearance for r in trail.select("clearance").distinct().collect()} == {"NOT_CLEARED"}
    assert sorted(map(str, trail.select(columns).collect())) == sorted(map(str, blocked))
