"""Gold marts over shift clearance and the short reports people ask for.

Per-site counts of distinct workers are computed in two steps — per (site,
person) flags first, then counts per site — so each step combines map-side and
a site holding a large share of people is reduced before the shuffle, instead
of several ``count(DISTINCT ...)`` expanding every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date, pct, verdict_of_rank, verdict_rank
from workwarrant.plans.clearance import clearance_wide, reason_column, states_wide
from workwarrant.plans.roster import renewal_worklist, site_roster, unplanned_transfer
from workwarrant.sources.extracts import Extracts

CLEARED = ["CLEARED", "CLEARED_EXPIRING"]


def _per_person_flags(rows: DataFrame, keys: list[str]) -> DataFrame:
    c = F.col("clearance")
    return rows.groupBy(*keys, "employee_id").agg(
        F.max(c.isin(*CLEARED)).alias("cleared"),
        F.max(c == "NOT_CLEARED").alias("blocked"),
        F.max(c == "SUPERVISION_REQUIRED").alias("supervision"),
    )


def gold_site_coverage(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct workers scheduled / cleared / blocked / needing supervision per site, all dates.

    A worker can fall in several counts (one cleared and one blocked
    requirement), as the operational mart defines it.
    """
    flags = _per_person_flags(clearance_wide(x, as_of), ["location"])
    out = flags.groupBy("location").agg(
        F.count("*").alias("scheduled_workers"),
        F.count_if("cleared").alias("cleared_workers"),
        F.count_if("blocked").alias("blocked_workers"),
        F.count_if("supervision").alias("supervision_required_workers"),
    )
    return out.withColumn("coverage_pct", pct(F.col("cleared_workers"), F.col("scheduled_workers"), 1))


def _worst_per_person_day(x: Extracts, as_of: dt.date) -> DataFrame:
    rows = clearance_wide(x, as_of).filter(F.col("work_date") > as_date(as_of))
    return rows.groupBy("location", "work_date", "employee_id").agg(
        verdict_of_rank(F.min(verdict_rank(F.col("clearance")))).alias("worst_clearance")
    )


def site_coverage_strict(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forward person-days per site and day by worst verdict; each person counted once."""
    w = F.col("worst_clearance")
    out = _worst_per_person_day(x, as_of).groupBy("location", "work_date").agg(
        F.count("*").alias("people"),
        F.count_if(w.isin(*CLEARED)).alias("cleared"),
        F.count_if(w == "SUPERVISION_REQUIRED").alias("supervision"),
        F.count_if(w == "NOT_CLEARED").alias("blocked"),
    )
    return out.withColumn("coverage_pct", pct(F.col("cleared"), F.col("people"), 1))


def gold_first_time_hazardous(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = clearance_wide(x, as_of).filter(F.col("first_time_performing") & F.col("is_regulated"))
    return rows.select(
        "employee_id",
        "work_date",
        "work_center_id",
        "qualification_id",
        "issued_on",
        "location",
        "regulation_reference",
        "first_performance_status",
        "clearance",
    )


def first_time_hazardous_by_plant(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    out = gold_first_time_hazardous(x, as_of).groupBy("location").agg(F.count("*").alias("first_time_rows"))
    return out.orderBy(F.col("first_time_rows").desc(), F.col("location").asc_nulls_last())


def verdict_counts(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return clearance_wide(x, as_of).groupBy("clearance").agg(F.count("*").alias("assignments"))


def _keep_extreme(df: DataFrame, column: str, largest: bool) -> DataFrame:
    """Rows whose ``column`` equals its maximum (or minimum); ties kept."""
    agg = F.max(column) if largest else F.min(column)
    extreme = df.agg(agg.alias("_extreme"))
    return df.join(F.broadcast(extreme), F.col(column) == F.col("_extreme")).drop("_extreme")


def plant_most_blocked(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    cov = gold_site_coverage(x, as_of).filter(F.col("location").isNotNull())
    return _keep_extreme(cov.select("location", "blocked_workers"), "blocked_workers", largest=True)


def expiring_clearances(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = clearance_wide(x, as_of).filter(F.col("clearance") == "CLEARED_EXPIRING")
    out = rows.select(
        "employee_id", "work_date", "work_center_id", "qualification_id", "issued_on", "days_until_expiry"
    )
    return out.orderBy("days_until_expiry", "employee_id", "work_date", "work_center_id", "qualification_id",
                       "issued_on")


def rarest_credentials(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    counts = (
        states_wide(x, as_of)
        .select("qualification_id", "employee_id")
        .distinct()
        .groupBy("qualification_id")
        .agg(F.count("*").alias("worker_count"))
    )
    return _keep_extreme(counts, "worker_count", largest=False)


def expiring_workers_by_site(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = renewal_worklist(x, as_of).filter(
        F.col("location").isNotNull() & F.col("days_until_expiry").between(0, 90)
    )
    out = rows.select("location", "employee_id").distinct().groupBy("location").agg(F.count("*").alias("workers"))
    return out.orderBy(F.col("workers").desc(), "location")


def _tomorrow(x: Extracts, as_of: dt.date) -> DataFrame:
    return clearance_wide(x, as_of).filter(F.col("work_date") == F.date_add(as_date(as_of), 1))


def report_blocked(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = _tomorrow(x, as_of).filter(F.col("clearance") == "NOT_CLEARED")
    return rows.select(
        "employee_id", "work_center_id", "qualification_id", reason_column(as_of).alias("reason")
    ).distinct()


def report_supervision(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = _tomorrow(x, as_of).filter(F.col("clearance") == "SUPERVISION_REQUIRED")
    return rows.select("employee_id", "work_center_id", "qualification_id", "location").distinct()


def report_audit_ready(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, site_hint: str | None = None) -> DataFrame:
    rows = site_roster(x, as_of).filter(
        F.col("is_regulated") & ~F.col("qualification_state").isin("CURRENT", "EXPIRING")
    )
    if site_hint is not None:
        rows = rows.filter(F.lower(F.col("location")).contains(site_hint.lower()))
    return rows.select("location", "employee_id", "qualification_id", "issued_on", "qualification_state")


def report_transfers(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return unplanned_transfer(x, as_of).orderBy(
        F.col("work_date").desc(),
        "employee_id",
        "scheduled_wc_code",
        "qualification_id",
        F.col("issued_on").asc_nulls_first(),
    )


def report_renewals(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = renewal_worklist(x, as_of)
    lapsed = rows.agg(F.count_if(F.col("bucket") == "LAPSED").alias("lapsed_total"))
    return (
        rows.select("employee_id", "qualification_id", "issued_on", "days_until_expiry", "bucket")
        .crossJoin(F.broadcast(lapsed))
        .orderBy("days_until_expiry", "employee_id", "qualification_id", "issued_on")
    )


def daily_floor_briefing(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tomorrow's floor per site: scheduled, blocked, supervision, recent transfers, renewals due."""
    today = as_date(as_of)
    floor = _per_person_flags(_tomorrow(x, as_of), ["location"]).groupBy("location").agg(
        F.count("*").alias("scheduled"),
        F.count_if("blocked").alias("blocked"),
        F.count_if("supervision").alias("supervision"),
    )
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    transfers = (
        unplanned_transfer(x, as_of)
        .filter(F.col("work_date").between(F.date_sub(today, 6), today))
        .select("employee_id")
        .distinct()
        .join(people, "employee_id")
        .groupBy("location")
        .agg(F.count("*").alias("transfers_7d"))
    )
    renewals = (
        renewal_worklist(x, as_of)
        .filter(F.col("bucket") == "DUE_30")
        .groupBy("location")
        .agg(F.count("*").alias("renewals_due_30"))
    )
    return (
        floor.join(transfers, floor.location.eqNullSafe(transfers.location), "left")
        .drop(transfers.location)
        .join(renewals, floor.location.eqNullSafe(renewals.location), "left")
        .select(
            floor.location,
            "scheduled",
            "blocked",
            "supervision",
            F.coalesce("transfers_7d", F.lit(0)).cast("bigint").alias("transfers_7d"),
            F.coalesce("renewals_due_30", F.lit(0)).cast("bigint").alias("renewals_due_30"),
        )
    )
