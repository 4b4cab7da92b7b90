"""Shifts are moved by person only, and in tasks that do not grow with the schedule."""

import re

import pytest

from workwarrant import queries
from workwarrant.operators.dedupe import Order, first_per_key
from workwarrant.operators.sizing import tasks_for
from workwarrant.sources.extracts import Extracts
from workwarrant.sources.silver import silver_holdings


@pytest.mark.parametrize("name", ["shift_clearance", "clearance_reason", "held_on_day", "first_time_at_work_center"])
def test_no_shuffle_deals_a_persons_days_apart(spark, data_root, name):
    plan = getattr(queries, name)(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert dealt
    assert not [keys for keys in dealt if "employee_id#" in keys and "work_date#" in keys]


def test_fewer_columns_come_from_the_same_row(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x", None, 5), ("a", 2, "y", "p", 4), ("a", 2, "y", "o", 9), ("b", None, None, "q", 1)],
        "key string, version int, first string, second string, third int")
    whole = first_per_key(rows, ["key"], [Order("version", descending=True)])
    for columns in (["first"], ["second", "version"], ["third"], []):
        part = first_per_key(rows, ["key"], [Order("version", descending=True)], columns)
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.select(part.columns).collect()))
        assert set(part.columns) == {"key", *columns}


def test_tasks_follow_the_number_of_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(spark.range(20), 10) is None
    assert tasks_for(spark.range(10 * least + 1), 10) == (least + 1 if least > 1 else None)
    assert tasks_for(spark.range(100 * least), 10) == 10 * least


def test_holdings_are_dealt_over_the_tasks_asked_for(spark, data_root):
    raw = Extracts(spark, str(data_root / "sf0.001")).raw("employee_qualification")
    assert silver_holdings(raw, 5).kept.rdd.getNumPartitions() == 5
