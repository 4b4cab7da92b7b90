"""Ready answers to the questions that supervisors and auditors ask most.

Each answer is a selection from one of two results: the verdict of every shift
row with its reason, or the state of every holding with its renewal date.  The
filters stand in front of the look-up of people's names, so only rows that are
shown are joined to the roster.  A plant is given by its ``site_id``; without
one, the site with most people on the roster is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date
from workwarrant.plans.clearance import clearance_wide, reason_column, states_wide
from workwarrant.plans.marts import gold_site_coverage
from workwarrant.plans.roster import renewal_wide
from workwarrant.sources.extracts import Extracts


def named(x: Extracts, rows: DataFrame) -> DataFrame:
    """``rows`` with the name of each employee, NULL for those not on the roster."""
    roster = x.people.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
    return rows.join(roster, "employee_id", "left")


def verdicts(x: Extracts, as_of: dt.date, wanted: Column) -> DataFrame:
    """Shift verdicts that meet ``wanted``, with the employee's name and the reason."""
    return named(x, clearance_wide(x, as_of).filter(wanted).withColumn("reason", reason_column(as_of)))


def at_plant(x: Extracts, rows: DataFrame, site_id: str | None) -> DataFrame:
    """Those of ``rows`` whose location is the given site, or else the largest one."""
    if site_id is None:
        staffed = x.site.join(x.people.groupBy("locationname").count(), "locationname")
        chosen = staffed.orderBy(F.desc("count"), "site_id").limit(1)
    else:
        chosen = x.site.filter(F.col("site_id") == site_id)
    return rows.join(chosen.select(F.col("locationname").alias("location")).distinct(), "location", "left_semi")


def mentions(hint: str) -> Column:
    """Whether the credential's name contains ``hint``, in any case."""
    return F.lower("qualification_name").contains(hint.lower())


def blocked() -> Column:
    return F.col("clearance") == "NOT_CLEARED"


def regulated_expiring_soonest(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Regulated holdings that are up for renewal, the most urgent first."""
    due = named(x, renewal_wide(x, as_of).filter("is_regulated"))
    shown = due.select("employee_id", "employee_name", "location", "qualification_id", "expires_on", "days_until_expiry")
    return shown.orderBy("days_until_expiry", "employee_id", "qualification_id")


def not_cleared_at_plant(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, site_id: str | None = None) -> DataFrame:
    """Who may not do their scheduled work at one plant, and why."""
    rows = at_plant(x, verdicts(x, as_of, blocked()), site_id)
    return rows.select("employee_id", "employee_name", "qualification_name", "reason")


def out_of_scope_holdings(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Holdings that do not count where their holder works."""
    rows = states_wide(x, as_of).filter(F.col("state") == "OUT_OF_SCOPE")
    return rows.select("employee_id", "qualification_name", "state", "scoped_to", "employee_location")


def supervision_required_list(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Shift rows that need a supervisor beside the worker."""
    rows = verdicts(x, as_of, F.col("clearance") == "SUPERVISION_REQUIRED")
    return rows.select("employee_id", "employee_name", "location", "work_center_desc", "qualification_name", "reason")


def audit_trail_not_cleared_at_plant(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, site_id: str | None = None) -> DataFrame:
    """The dated record of one plant's blocked work, with the evidence of the holding in question."""
    rows = at_plant(x, verdicts(x, as_of, blocked()), site_id)
    return rows.select(
        as_date(as_of).alias("as_of_date"), "employee_id", "employee_name", "work_center_desc",
        "qualification_name", "clearance", "reason", "evidence_reference",
    )


def renewals_in(x: Extracts, as_of: dt.date, bucket: str) -> DataFrame:
    """One bucket of the renewal worklist with names instead of codes."""
    titles = x.qualification.select("qualification_id", F.col("name").alias("qualification_name"))
    rows = named(x, renewal_wide(x, as_of).filter(F.col("bucket") == bucket).select("employee_id", "location", "qualification_id", "expires_on", "days_until_expiry"))
    shown = rows.join(titles, "qualification_id", "left").select(
        "employee_id", "employee_name", "location", "qualification_name", "expires_on", "days_until_expiry"
    )
    return shown.orderBy("days_until_expiry", "employee_id", "qualification_name")


def lapsed_certifications(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewals_in(x, as_of, "LAPSED")


def due_within_30_days(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewals_in(x, as_of, "DUE_30")


def first_time_hazardous_list(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Regulated work that its worker has never done before."""
    return verdicts(x, as_of, F.col("first_time_performing") & F.col("is_regulated")).select(
        "employee_name", "location", "work_center_desc", "qualification_name", "regulation_reference",
        "first_performance_status", "clearance", "reason",
    )


def credential_clearance_across_plants(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, name_hint: str = "confined") -> DataFrame:
    """Verdicts on one kind of credential, plant by plant."""
    rows = verdicts(x, as_of, mentions(name_hint))
    return rows.select("employee_id", "employee_name", "location", "clearance", "reason").orderBy("location", "employee_id")


def coverage_by_plant(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each plant's scheduled people who are cleared."""
    return gold_site_coverage(x, as_of).select("location", "coverage_pct").dropna().orderBy("location")


def not_cleared_and_why(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every blocked shift row with its reason."""
    rows = verdicts(x, as_of, blocked())
    return rows.select("employee_id", "employee_name", "location", "work_center_desc", "qualification_name", "reason")


def expired_holdings_by_name(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, name_hint: str = "confined") -> DataFrame:
    """Expired holdings of one kind of credential, with their evidence."""
    rows = states_wide(x, as_of).filter(mentions(name_hint) & (F.col("state") == "EXPIRED"))
    shown = rows.select("employee_id", "qualification_name", F.col("employee_location").alias("location"), "expires_on", "state", "evidence_reference")
    return shown.orderBy("location", "employee_id", "qualification_name")
