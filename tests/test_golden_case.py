"""One day at a small harbour, worked out by hand from the clearance rules.

People, dates and credentials are made up for the test.  Each person shows one
rule, among them the days on which a holding begins to warn and to fail.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from workwarrant import queries
from workwarrant.sources.schemas import RAW_SCHEMAS

TODAY = dt.date(2024, 5, 10)
NEXT = dt.date(2024, 5, 13)
LONG_AGO, LATER = dt.date(2020, 1, 1), dt.date(2030, 1, 1)

#: Person: holding as (credential, expires on, revoked on, scoped to), state and verdict for the crane or the hold.
CASES = {
    "W01": (("CRANE", LATER, None, None), "CURRENT", "CLEARED"),
    "W02": (("CRANE", None, None, None), "CURRENT", "CLEARED"),
    "W03": (("CRANE", dt.date(2024, 6, 9), None, None), "EXPIRING", "CLEARED_EXPIRING"),
    "W04": (("CRANE", dt.date(2024, 5, 9), None, None), "EXPIRED", "NOT_CLEARED"),
    "W05": (("CRANE", LATER, dt.date(2024, 4, 2), None), "REVOKED", "NOT_CLEARED"),
    "W06": (None, "MISSING", "NOT_CLEARED"),
    "W07": (("HOLD", LATER, None, "West Quay"), "CURRENT", "SUPERVISION_REQUIRED"),
    "W08": (("HOLD", LATER, None, "East Quay"), "OUT_OF_SCOPE", "NOT_CLEARED"),
    "W09": (("HOLD", LATER, None, "West Quay"), "CURRENT", "CLEARED"),
    "W10": (("CRANE", TODAY, None, None), "EXPIRING", "CLEARED_EXPIRING"),
    "W11": (("CRANE", dt.date(2024, 6, 10), None, None), "CURRENT", "CLEARED"),
}


def columns(name: str) -> list[str]:
    return StructType.fromDDL(RAW_SCHEMAS[name]).fieldNames()


def needed(person: str) -> str:
    holding = CASES[person][0]
    return holding[0] if holding else "CRANE"


@pytest.fixture(scope="module")
def harbour(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("harbour")

    def save(name, rows):
        fields = columns(name)
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    save("qualification", [
        {"qualification_id": q, "name": q.title(), "is_regulated": True, "regulation_reference": "R1", "requires_supervised_first_performance": q == "HOLD",
         "scope": "SITE_SPECIFIC" if q == "HOLD" else "PORTABLE", "validity_months": 24, "renewal_warning_days": 30, "requires_competent_person": False}
        for q in ("CRANE", "HOLD")])
    save("workcenter_requirement", [{"work_center_id": f"AT_{q}", "qualification_id": q, "effective_from": LONG_AGO} for q in ("CRANE", "HOLD")])
    save("job_requirement", [])
    save("hr_employee", [{"id": p, "name": p, "locationname": "West Quay", "descr": "Docker", "paystatus": "A", "workforce": "PLANT"} for p in CASES])
    save("employee_qualification", [
        {"employee_id": p, "qualification_id": h[0], "issued_on": LONG_AGO, "expires_on": h[1], "revoked_on": h[2], "scoped_to": h[3]} for p, (h, *_) in CASES.items() if h])
    shift = lambda p, day, status, actual: {
        "employee_id": p, "work_date": day, "scheduled_wc_code": f"AT_{needed(p)}", "actual_wc_code": actual, "assignment_status": status,
        "wc_count_on_date": 1, "extracted_at": dt.datetime(2024, 5, 10, 3)}
    save("schedule_history", [shift(p, NEXT, "SCHEDULED", "") for p in CASES] + [shift("W09", dt.date(2024, 3, 4), "WORKED", "AT_HOLD")])
    save("first_performance", [])
    return str(folder)


def test_each_rule_gives_its_verdict(spark, harbour):
    rows = [r for r in queries.shift_clearance(spark, harbour, as_of=TODAY).collect() if r.work_date == NEXT]
    assert {r.employee_id: (r.qualification_id, r.qualification_state, r.clearance) for r in rows} == {p: (needed(p), *CASES[p][1:]) for p in CASES}
    assert {r.employee_id for r in rows if not r.first_time_performing} == {"W09"}


def test_a_file_that_lands_later_is_seen(spark, harbour):
    before = queries.requirement_for_shift(spark, harbour).count()
    extra = spark.read.parquet(f"{harbour}/schedule_history.parquet").where("employee_id = 'W01'").selectExpr("* except (work_date)", "date_add(work_date, 1) as work_date")
    extra.select(*columns("schedule_history")).write.mode("append").parquet(f"{harbour}/schedule_history.parquet")
    assert queries.requirement_for_shift(spark, harbour).count() == before + 1
