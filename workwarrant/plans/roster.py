"""Point-in-time audit roster and the worklists built on it.

What each active person's current work centers and job demand today, the state
of every matching holding, transfers into work the person was not cleared for,
renewals due, and per-person credential counts.  All joins are keyed on the
person; requirement tables are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import (
    DEFAULT_AS_OF,
    HELD_STATES,
    as_date,
    first_match,
    held_on,
    in_force,
)
from workwarrant.plans.clearance import states_wide
from workwarrant.sources.extracts import Extracts


def _open_after(to: Column, day: Column) -> Column:
    """Requirement counts when its end is open or later than ``day`` (no start test)."""
    return to.isNull() | (to > day)


def requirement_as_of_now(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (person, credential) demanded today by current centers and the job title.

    Requirements that start after ``as_of`` already count: only the end date is
    tested.
    """
    today = as_date(as_of)
    active = x.active_people.select(F.col("id").alias("employee_id"), "descr")
    wc = x.wc_requirements
    by_center = (
        x.assignment.select("employee_id", "work_center_id")
        .join(active.select("employee_id"), "employee_id", "left_semi")
        .alias("a")
        .join(
            wc.alias("r"),
            (F.col("a.work_center_id") == F.col("r.work_center_id"))
            & _open_after(F.col("r.effective_to"), today),
        )
        .select("a.employee_id", "r.qualification_id")
    )
    job = x.job_requirements
    by_job = (
        active.alias("p")
        .join(
            job.alias("j"),
            (F.col("p.descr") == F.col("j.job_description"))
            & _open_after(F.col("j.effective_to"), today),
        )
        .select("p.employee_id", "j.qualification_id")
    )
    return by_center.unionByName(by_job).distinct()


def roster_wide(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    people = x.people.select(
        F.col("id").alias("employee_id"), F.col("locationname").alias("location"), F.col("supvid").alias("supervisor_id")
    )
    q = x.qualification.select("qualification_id", F.col("name").alias("qualification_name"), "is_regulated")
    states = states_wide(x, as_of).select(
        "employee_id", "qualification_id", "issued_on", "state", "expires_on", "revoked_on", "days_until_expiry"
    )
    return (
        requirement_as_of_now(x, as_of)
        .join(people, "employee_id")
        .join(q, "qualification_id", "left")
        .join(states, ["employee_id", "qualification_id"], "left")
        .withColumn("qualification_state", F.coalesce("state", F.lit("MISSING")))
        .drop("state")
    )


ROSTER_COLUMNS = [
    "location",
    "employee_id",
    "supervisor_id",
    "qualification_id",
    "qualification_name",
    "is_regulated",
    "issued_on",
    "qualification_state",
    "expires_on",
    "days_until_expiry",
]


def site_roster(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return roster_wide(x, as_of).select(*ROSTER_COLUMNS)


def _held(state: Column) -> Column:
    return state.isin(*HELD_STATES)


def site_roster_summary(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    r = site_roster(x, as_of).filter(F.col("is_regulated"))
    out = r.groupBy("location").agg(
        F.countDistinct("employee_id").alias("people"),
        F.countDistinct(F.when(~_held(F.col("qualification_state")), F.col("employee_id"))).alias("people_with_gaps"),
    )
    return out.withColumn("compliant", F.col("people") - F.col("people_with_gaps"))


def _transfers(x: Extracts) -> DataFrame:
    people = x.people.select(F.col("id").alias("employee_id"))
    return (
        x.schedule.filter(
            F.col("actual_wc_code").isNotNull() & (F.col("actual_wc_code") != F.col("scheduled_wc_code"))
        )
        .select("employee_id", "work_date", "scheduled_wc_code", "actual_wc_code")
        .join(people, "employee_id", "left_semi")
    )


def unplanned_transfer(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Transfers into centers whose credential the person does not hold validly today.

    Today's state is used for a past day and the requirement's start is not
    tested, as the operational rule does; see ``transfer_point_in_time`` for
    the day-accurate form.
    """
    t = _transfers(x).alias("t")
    need = t.join(
        x.wc_requirements.alias("r"),
        (F.col("t.actual_wc_code") == F.col("r.work_center_id"))
        & _open_after(F.col("r.effective_to"), F.col("t.work_date")),
    ).select("t.*", "r.qualification_id")
    need = need.join(x.qualification.select("qualification_id"), "qualification_id")
    states = states_wide(x, as_of).select("employee_id", "qualification_id", "issued_on", "state")
    rows = need.join(states, ["employee_id", "qualification_id"], "left").withColumn(
        "qualification_state", F.coalesce("state", F.lit("MISSING"))
    )
    return (
        rows.filter(~_held(F.col("qualification_state")))
        .select(
            "employee_id",
            "work_date",
            "scheduled_wc_code",
            "actual_wc_code",
            "qualification_id",
            "issued_on",
            "qualification_state",
        )
        .distinct()
    )


def transfer_point_in_time(x: Extracts) -> DataFrame:
    """Transfers into work whose credential was not held on the day itself."""
    t = _transfers(x).alias("t")
    need = t.join(
        x.wc_requirements.alias("r"),
        (F.col("t.actual_wc_code") == F.col("r.work_center_id"))
        & in_force(F.col("r.effective_from"), F.col("r.effective_to"), F.col("t.work_date")),
    ).select("t.*", "r.qualification_id").alias("n")
    h = x.holdings.select("employee_id", "qualification_id", "issued_on", "expires_on", "revoked_on").alias("h")
    unheld = need.join(
        h,
        (F.col("n.employee_id") == F.col("h.employee_id"))
        & (F.col("n.qualification_id") == F.col("h.qualification_id"))
        & held_on(F.col("h.issued_on"), F.col("h.expires_on"), F.col("h.revoked_on"), F.col("n.work_date")),
        "left_anti",
    )
    return unheld.select(
        "employee_id", "work_date", "scheduled_wc_code", "actual_wc_code", "qualification_id"
    ).distinct()


def renewal_bucket(days: Column) -> Column:
    return first_match(
        [(days < 0, F.lit("LAPSED")), (days <= 30, F.lit("DUE_30")), (days <= 60, F.lit("DUE_60"))],
        F.lit("DUE_90"),
    )


def renewal_wide(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    people = x.people.select(
        F.col("id").alias("employee_id"),
        F.col("locationname").alias("location"),
        F.col("deptname").alias("department"),
        F.col("supvid").alias("supervisor_id"),
    )
    s = states_wide(x, as_of).filter(
        F.col("days_until_expiry").isNotNull() & (F.col("days_until_expiry") <= 90) & F.col("revoked_on").isNull()
    )
    return s.join(people, "employee_id").withColumn("bucket", renewal_bucket(F.col("days_until_expiry")))


def renewal_worklist(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewal_wide(x, as_of).select(
        "employee_id",
        "qualification_id",
        "issued_on",
        "location",
        "department",
        "supervisor_id",
        "expires_on",
        "days_until_expiry",
        "bucket",
    )


def renewal_buckets(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewal_worklist(x, as_of).groupBy("bucket").agg(F.count("*").alias("n"))


def sorted_list_text(values: Column, sep: str = ", ") -> Column:
    """Sorted list joined as text, NULL when empty."""
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def credential_counts(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    q = x.qualification.filter(F.col("is_regulated")).select("qualification_id", F.col("name").alias("qname"))
    states = states_wide(x, as_of).select("employee_id", "qualification_id", "state")
    rows = (
        requirement_as_of_now(x, as_of)
        .join(q, "qualification_id")
        .join(states, ["employee_id", "qualification_id"], "left")
        .withColumn("st", F.coalesce("state", F.lit("MISSING")))
    )
    return rows.groupBy("employee_id").agg(
        F.count("*").alias("required_count"),
        F.count_if(_held(F.col("st"))).alias("held_count"),
        sorted_list_text(F.collect_set(F.when(~_held(F.col("st")), F.col("qname")))).alias("missing_list"),
    )


def incident_review(x: Extracts) -> DataFrame:
    inc = x.incidents
    site = x.site.select("site_id", F.col("locationname").alias("location"))
    people = x.people.select(
        F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), F.col("descr").alias("job_description")
    )
    q = x.qualification.select("qualification_id", F.col("name").alias("qname"))
    needs = (
        inc.select("recordable_incident_id", "employee_id", "work_center_id", "incident_on")
        .alias("i")
        .join(
            x.wc_requirements.alias("r"),
            (F.col("i.work_center_id") == F.col("r.work_center_id"))
            & in_force(F.col("r.effective_from"), F.col("r.effective_to"), F.col("i.incident_on")),
        )
        .select("i.*", "r.qualification_id", "r.effective_from")
        .join(q, "qualification_id")
        .alias("n")
    )
    h = x.holdings.select("employee_id", "qualification_id", "issued_on", "expires_on", "revoked_on").alias("h")
    flagged = (
        needs.join(
            h,
            (F.col("n.employee_id") == F.col("h.employee_id"))
            & (F.col("n.qualification_id") == F.col("h.qualification_id"))
            & held_on(F.col("h.issued_on"), F.col("h.expires_on"), F.col("h.revoked_on"), F.col("n.incident_on")),
            "left",
        )
        .groupBy("n.recordable_incident_id", "n.qualification_id", "n.effective_from", "n.qname")
        .agg(F.max(F.col("h.issued_on").isNotNull()).alias("held"))
    )
    lists = flagged.groupBy("recordable_incident_id").agg(
        sorted_list_text(F.collect_list("qname")).alias("required_at_time"),
        sorted_list_text(F.collect_list(F.when(~F.col("held"), F.col("qname")))).alias("unheld_at_time"),
    )
    return (
        inc.join(site, "site_id", "left")
        .join(people, "employee_id", "left")
        .join(lists, "recordable_incident_id", "left")
        .select(
            "recordable_incident_id",
            "case_number",
            "location",
            "incident_on",
            "classification",
            "employee_name",
            "job_description",
            "work_center_id",
            "required_at_time",
            "unheld_at_time",
        )
    )


def roster_lookup(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    held = (
        states_wide(x, as_of)
        .filter(F.col("is_regulated") & _held(F.col("state")))
        .groupBy("employee_id")
        .agg(F.count("*").alias("current_regulated"))
    )
    people = x.active_people.select(
        F.col("id").alias("employee_id"), "name", F.col("locationname").alias("location")
    )
    out = people.join(held, "employee_id", "left").withColumn(
        "current_regulated", F.coalesce("current_regulated", F.lit(0)).cast("bigint")
    )
    return out.orderBy(
        (F.col("current_regulated") > 0).desc(), F.col("name").asc_nulls_last(), F.col("employee_id")
    )


# Job-title keywords for the isolation role, in rule order: first match wins.
ROLE_RULES = [
    (("maintenance", "technician"), "AUTHORIZED"),
    (("supervisor", "manager"), "AUTHORIZED"),
    (("welder", "painter"), "AFFECTED"),
    (("operator", "inspector"), "AFFECTED"),
]


def role_classification(x: Extracts) -> DataFrame:
    title = F.lower(F.trim(F.col("descr")))
    cases = [(_any(title, words), F.lit(role)) for words, role in ROLE_RULES]
    return x.people.select(F.col("id").alias("employee_id"), first_match(cases, F.lit("NONE")).alias("role"))


def _any(title: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(title.contains(w), F.lit(False))
    return cond
