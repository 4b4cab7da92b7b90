"""Learning obligations: policy catalog → assignments → status, team and policy views.

Policies are assigned by audience rule against the roster (all staff, office,
plant, a department, supervisory people).  The rule is not an equality, so the
roster meets the catalog in a broadcast nested-loop join whose build side is
the size-checked catalog (ten rows): work is linear in the roster and the
roster is never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date, days_between, first_match, pct
from workwarrant.operators.sizing import broadcast_if_small
from workwarrant.operators.versioned import insert_if_absent, read_latest, write_version
from workwarrant.plans.crew import supervisory
from workwarrant.session import tag, work_dir
from workwarrant.sources.extracts import Extracts

#: A sample catalog in the order of POLICY_SCHEMA, for extracts that bring none of their own.
POLICIES = [
    ("SITE_RULES", "Site rules and emergency exits", "COMPLIANCE", "DUE_DATE", "ALL_STAFF", None, 12, 21, "Site charter", "Safety", dt.date(2021, 3, 1)),
    ("HEARING", "Hearing protection refresher", "COMPLIANCE", "DUE_DATE", "PLANT", None, 18, 30, "Site charter", "Safety", dt.date(2022, 5, 16)),
    ("SCREEN_WORK", "Screen work and posture", "COMPLIANCE", "DUE_DATE", "OFFICE", None, 36, 30, None, "Health", dt.date(2020, 9, 1)),
    ("GIFTS", "Gifts and hospitality statement", "COMPLIANCE", "DUE_DATE", "DEPARTMENT", "Purchasing", 12, 14, None, "Purchasing", dt.date(2023, 1, 9)),
    ("SHIFT_LEAD", "Leading a shift", "ROLE", "DUE_DATE", "SUPERVISORY", None, None, 45, None, "Operations", dt.date(2024, 2, 5)),
    ("READ_DRAWINGS", "Reading technical drawings", "DEVELOPMENT", "ELECTIVE", "PLANT", None, None, 0, None, "Engineering", dt.date(2022, 10, 3)),
    ("CLEAR_WRITING", "Clear written reports", "DEVELOPMENT", "ELECTIVE", "ALL_STAFF", None, None, 0, None, "Operations", dt.date(2023, 6, 12)),
]
POLICY_SCHEMA = (
    "policy_id string, title string, category string, enforcement string, applies_to string, "
    "applies_value string, cadence_months int, warning_days int, authority string, owner_name string, in_force_on date"
)
DUE_AFTER_DAYS = 60
# Worklist order: most urgent first.
STATUS_ORDER = ["OVERDUE", "DUE_SOON", "IN_PROGRESS", "ON_TRACK", "COMPLETE"]
ASSIGNMENT_SCHEMA = (
    "policy_id string, employee_id string, assigned_on date, due_on date, completed_on date, "
    "self_enrolled boolean, score double"
)


def policy_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(POLICIES, POLICY_SCHEMA)


def _eligible(person_workforce: Column, dept: Column, level: Column) -> Column:
    rule = F.col("applies_to")
    return (
        (rule == "ALL_STAFF")
        | ((rule == "OFFICE") & (person_workforce == "OFFICE"))
        | ((rule == "PLANT") & (person_workforce == "PLANT"))
        | ((rule == "DEPARTMENT") & (dept == F.col("applies_value")))
        | ((rule == "SUPERVISORY") & supervisory(level))
    )


def policy_assignment_expand(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, policies: DataFrame | None = None
                             ) -> DataFrame:
    """Assign every non-elective policy to each eligible active person, due sixty days after assignment.

    A person is assigned a policy on the day it comes into force or on the day of
    entering the job, whichever is later, and again every ``cadence_months``.  The
    latest assignment up to ``as_of`` counts, so its due day stays the same from run to run.
    """
    today = as_date(as_of)
    catalog = broadcast_if_small(
        (policy_catalog(x.spark) if policies is None else policies).filter(F.col("enforcement") != "ELECTIVE"),
        max_rows=10_000,
    )
    people = x.active_people.select(
        F.col("id").alias("employee_id"), "workforce", "deptname", "careerleveldescription", "jobentrydate"
    )
    pairs = people.join(catalog, _eligible(F.col("workforce"), F.col("deptname"), F.col("careerleveldescription")))
    pairs = pairs.withColumn("_first", F.greatest("in_force_on", "jobentrydate")).filter(F.col("_first") <= today)
    cycles = F.floor(F.floor(F.months_between(today, F.col("_first"))) / F.col("cadence_months"))
    assigned = F.add_months("_first", F.coalesce(cycles * F.col("cadence_months"), F.lit(0)).cast("int"))
    return pairs.select(
        "policy_id",
        "employee_id",
        assigned.alias("assigned_on"),
        F.date_add(assigned, DUE_AFTER_DAYS).alias("due_on"),
    )


def status_of(completed: Column, due: Column, warning_days: Column, today: Column) -> Column:
    return first_match(
        [
            (completed.isNotNull(), F.lit("COMPLETE")),
            (due.isNull(), F.lit("IN_PROGRESS")),
            (due < today, F.lit("OVERDUE")),
            (due <= F.date_add(today, warning_days), F.lit("DUE_SOON")),
        ],
        F.lit("ON_TRACK"),
    )


def assignment_status(x: Extracts, assignments: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      policies: DataFrame | None = None) -> DataFrame:
    """Each assignment with person, policy, days until due and status (policy's warning window)."""
    today = as_date(as_of)
    catalog = broadcast_if_small(policy_catalog(x.spark) if policies is None else policies, max_rows=10_000)
    people = x.people.select(
        F.col("id").alias("employee_id"),
        F.col("name").alias("employee_name"),
        F.col("descr").alias("job_description"),
        F.col("deptname").alias("department"),
        F.col("locationname").alias("location"),
        F.col("supvid").alias("supervisor_id"),
        F.col("supvname").alias("supervisor_name"),
        "workforce",
    )
    rows = assignments.join(catalog.drop("applies_to", "applies_value", "cadence_months", "in_force_on"), "policy_id").join(
        people, "employee_id"
    )
    return rows.select(
        "employee_id",
        "employee_name",
        "job_description",
        "department",
        "location",
        "supervisor_id",
        "supervisor_name",
        "workforce",
        "policy_id",
        "title",
        "category",
        "enforcement",
        "authority",
        "owner_name",
        "assigned_on",
        "due_on",
        "completed_on",
        F.coalesce("self_enrolled", F.lit(False)).alias("self_enrolled"),
        "score",
        F.when(F.col("due_on").isNotNull(), days_between(F.col("due_on"), today)).alias("days_until_due"),
        status_of(F.col("completed_on"), F.col("due_on"), F.col("warning_days"), today).alias("status"),
    )


def team_compliance(status_rows: DataFrame) -> DataFrame:
    comp = F.col("category") == "COMPLIANCE"
    st = F.col("status")
    out = status_rows.filter(F.col("supervisor_id").isNotNull()).groupBy(
        "supervisor_id", "supervisor_name", "location"
    ).agg(
        F.countDistinct("employee_id").alias("team_size"),
        F.count_if(comp).alias("compliance_assigned"),
        F.count_if(comp & (st == "COMPLETE")).alias("compliance_complete"),
        F.count_if(comp & (st == "OVERDUE")).alias("compliance_overdue"),
        F.count_if(comp & (st == "DUE_SOON")).alias("compliance_due_soon"),
        F.count_if(F.col("category") == "DEVELOPMENT").alias("development_taken"),
        F.countDistinct(F.when(F.col("category") == "DEVELOPMENT", F.col("employee_id"))).alias("people_developing"),
    )
    return out.withColumn("compliance_pct", pct(F.col("compliance_complete"), F.col("compliance_assigned"), 0))


def policy_status(x: Extracts, assignments: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  policies: DataFrame | None = None) -> DataFrame:
    """Per policy: assigned, completed, overdue, completion %; policies without assignments kept at 0."""
    today = as_date(as_of)
    per = assignments.groupBy("policy_id").agg(
        F.count("*").alias("assigned"),
        F.count_if(F.col("completed_on").isNotNull()).alias("completed"),
        F.count_if(F.col("completed_on").isNull() & F.col("due_on").isNotNull() & (F.col("due_on") < today)).alias(
            "overdue"
        ),
    )
    catalog = policy_catalog(x.spark) if policies is None else policies
    out = catalog.join(per, "policy_id", "left").select(
        "policy_id",
        "title",
        "category",
        "enforcement",
        "authority",
        "owner_name",
        "cadence_months",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["assigned", "completed", "overdue"]],
    )
    return out.withColumn("completion_pct", pct(F.col("completed"), F.col("assigned"), 0))


def learning_summary(status_rows: DataFrame) -> DataFrame:
    st = F.col("status")
    comp = F.col("category") == "COMPLIANCE"
    out = status_rows.agg(
        F.count("*").alias("assignments"),
        F.countDistinct("employee_id").alias("people"),
        F.count_if(st == "COMPLETE").alias("complete"),
        F.count_if(st == "OVERDUE").alias("overdue"),
        F.count_if(st == "DUE_SOON").alias("due_soon"),
        F.count_if(st == "IN_PROGRESS").alias("in_progress"),
        F.countDistinct(F.when(st == "OVERDUE", F.col("employee_id"))).alias("people_overdue"),
        F.count_if(comp).alias("_comp"),
        F.count_if(comp & (st == "COMPLETE")).alias("_comp_done"),
    )
    return out.withColumn("compliance_pct", pct(F.col("_comp_done"), F.col("_comp"), 0)).drop("_comp", "_comp_done")


def _urgency(st: Column) -> Column:
    return first_match([(st == s, F.lit(i)) for i, s in enumerate(STATUS_ORDER)], F.lit(len(STATUS_ORDER)))


def learning_ordered(status_rows: DataFrame) -> DataFrame:
    return status_rows.orderBy(
        _urgency(F.col("status")), F.col("due_on").asc_nulls_last(), F.col("employee_name").asc_nulls_last(),
        "employee_id", "policy_id",
    )


def report_development(status_rows: DataFrame) -> DataFrame:
    rows = status_rows.filter(F.col("category") == "DEVELOPMENT").select(
        "employee_id", "employee_name", "policy_id", "title", "assigned_on", "completed_on", "score", "status"
    )
    return rows.orderBy(_urgency(F.col("status")), F.col("assigned_on").desc(), "employee_id", "policy_id")


def report_compliance_overdue(status_rows: DataFrame) -> DataFrame:
    rows = status_rows.filter((F.col("category") == "COMPLIANCE") & (F.col("status") == "OVERDUE"))
    people = rows.agg(F.countDistinct("employee_id").alias("people_overdue"))
    return (
        rows.select("employee_id", "employee_name", "supervisor_id", "policy_id", "title", "due_on", "days_until_due")
        .crossJoin(F.broadcast(people))
        .orderBy("days_until_due", "employee_id", "policy_id")
    )


def report_team_completion(status_rows: DataFrame) -> DataFrame:
    return team_compliance(status_rows).orderBy(
        F.col("compliance_pct").desc_nulls_last(), "supervisor_id", F.col("location").asc_nulls_last()
    )


def report_person_record(x: Extracts, status_rows: DataFrame, name_hint: str, as_of: dt.date = DEFAULT_AS_OF
                         ) -> DataFrame:
    """For people whose name contains ``name_hint`` (any case): their credentials and learning items."""
    from workwarrant.plans.clearance import states_wide

    who = x.people.filter(F.lower(F.col("name")).contains(name_hint.lower())).select(
        F.col("id").alias("employee_id"), F.col("name").alias("employee_name")
    )
    creds = states_wide(x, as_of).join(who, "employee_id").select(
        "employee_id",
        "employee_name",
        F.lit("CREDENTIAL").alias("kind"),
        F.col("qualification_id").alias("item_id"),
        F.col("qualification_name").alias("item_name"),
        F.col("state").alias("status"),
        F.col("expires_on").alias("due_on"),
    )
    learning = status_rows.join(who.select("employee_id"), "employee_id", "left_semi").select(
        "employee_id",
        "employee_name",
        F.lit("LEARNING").alias("kind"),
        F.col("policy_id").alias("item_id"),
        F.col("title").alias("item_name"),
        "status",
        "due_on",
    )
    return creds.unionByName(learning).orderBy("employee_id", "kind", "item_id", F.col("due_on").asc_nulls_last())


# ---------------------------------------------------------------- recurring courses
CYCLE_KEY = ["policy_id", "employee_id", "assigned_on"]


def due_again(policies: DataFrame, completions: DataFrame, underway: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """New assignments for ``people`` whose last completion has outlived the policy's cadence.

    ``policies`` has ``policy_id`` and ``cadence_months``, ``completions`` also ``employee_id`` and
    ``completed_on``; pairs in ``underway`` have an open assignment and get none.
    """
    today, pair = as_date(as_of), ["policy_id", "employee_id"]
    last = completions.groupBy(*pair).agg(F.max("completed_on").alias("last_completed_on"))
    due = last.join(policies, "policy_id").filter(F.add_months("last_completed_on", F.col("cadence_months")) <= today)
    due = due.join(people.select("employee_id"), "employee_id", "left_semi").join(underway, pair, "left_anti")
    return due.select(*pair, today.alias("assigned_on"), F.date_add(today, DUE_AFTER_DAYS).alias("due_on"), "last_completed_on")


def learning_cycle_run(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Assign expiring regulated credentials' courses again, append what is not yet stored, and return the day's assignments.

    Issued credentials are the completions, and enrolments in coming or past sessions the open assignments.
    """
    policies = x.qualification.filter("is_regulated and validity_months is not null").select(F.col("qualification_id").alias("policy_id"), F.col("validity_months").alias("cadence_months"))
    issued = x.raw("employee_qualification").filter(F.col("issued_on") <= as_date(as_of))
    issued = issued.select("employee_id", F.col("qualification_id").alias("policy_id"), F.col("issued_on").alias("completed_on"))
    enrolled = x.enrolment.filter(F.col("status").isin("ENROLLED", "WAITLIST")).join(x.sessions, "session_id")
    people = x.active_people.select(F.col("id").alias("employee_id"))
    new = due_again(policies, issued, enrolled.select(F.col("qualification_id").alias("policy_id"), "employee_id"), people, as_of)
    root = table or work_dir(x.spark, f"tables/learning_cycle/{tag(x.folder)}")
    stored = read_latest(x.spark, root)
    write_version(new if stored is None else insert_if_absent(stored, new, CYCLE_KEY), root)
    return read_latest(x.spark, root).filter(F.col("assigned_on") == as_date(as_of))
