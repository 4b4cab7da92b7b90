"""Shift clearance: who may do which scheduled regulated work, and why.

The chain, all keyed on the person so the large schedule side is shuffled by
``employee_id`` and everything else joins to it:

* ``requirement_for_shift`` — credentials each scheduled person-day needs, from
  the work center and the job, in force that day (equi join on the lookup key
  plus a half-open date range, against a broadcast requirement table).
* ``qualification_state`` — state of every holding at ``as_of``.
* ``worked_days`` / ``exercised_credentials`` — experience.
* ``first_time_at_work_center`` / ``first_time_performing`` — "is there an
  earlier day" rewritten as ``min(day)`` per key plus one left join, instead of
  a correlated EXISTS per row.
* ``shift_clearance`` — verdict per requirement row and matching holding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import (
    BLOCKING_STATES,
    DEFAULT_AS_OF,
    as_date,
    days_between,
    first_match,
    held_on,
    in_force,
    verdict_of_rank,
    verdict_rank,
)
from workwarrant.operators.dedupe import Order, first_per_key
from workwarrant.sources.extracts import Extracts
from workwarrant.sources.silver import LEDGER_KEY

REQUIREMENT_KEY = ["employee_id", "work_date", "work_center_id", "qualification_id"]
STATE_COLUMNS = ["issued_on", "expires_on", "revoked_on", "revoked_reason", "scoped_to", "evidence_reference", "state", "days_until_expiry"]
STATE_ORDER_BEST = ["CURRENT", "EXPIRING", "OUT_OF_SCOPE", "EXPIRED", "REVOKED"]


# ---------------------------------------------------------------- requirements
def _people(x: Extracts) -> DataFrame:
    return x.people.select(F.col("id").alias("employee_id"), "descr", F.col("locationname").alias("location"))


def by_key(rows: DataFrame, key: str | Column, value: Column, name: str) -> DataFrame:
    """One row per person with the map ``name`` from key to value; each key occurs once per person."""
    entry = F.struct((F.col(key) if isinstance(key, str) else key).alias("key"), value.alias("value"))
    return rows.groupBy("employee_id").agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def apart(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Deal a person's few facts by more than the person, so that the tasks which made them end here.

    Facts and shifts both lie by person; without this, one task would sort and group all of
    its facts and its shifts, and hold memory for each of these steps.
    """
    return rows.repartition("employee_id", *columns)


def needs_of(x: Extracts, shifts: DataFrame, sources: tuple[str, ...] = ("WORK_CENTER", "JOB")) -> DataFrame:
    """``shifts`` with one row per credential in force that day, and where the need comes from.

    ``shifts`` has one row per person, day and ``scheduled_wc_code``, and the job title
    ``descr`` if jobs are asked.  The lists of requirements are small and go to the
    shifts, so no shift is moved or grouped.
    """
    keys = {"WORK_CENTER": "scheduled_wc_code", "JOB": "descr"}
    rows, nothing = shifts, F.array().cast("array<string>")
    for source in sources:
        lists = x.requirement_lists.filter(F.col("source") == source).select(F.col("req_key").alias(keys[source]), "required")
        due = F.filter("required", lambda r: in_force(r["effective_from"], r["effective_to"], F.col("work_date")))
        names = F.coalesce(F.transform(due, lambda r: r["qualification_id"]), nothing)
        rows = rows.join(lists, keys[source], "left").withColumn(source, names).drop("required")
    every = F.array_distinct(F.concat(*sources))
    rows = rows.select("*", F.explode(every).alias("qualification_id"))
    found = [F.when(F.array_contains(source, F.col("qualification_id")), F.lit(source)) for source in sorted(sources)]
    return rows.withColumn("requirement_source", F.concat_ws("+", *found)).drop(*sources)


def requirements_wide(x: Extracts, schedule: DataFrame | None = None, people: DataFrame | None = None) -> DataFrame:
    """Requirement rows per schedule row, with person columns kept for later rules.

    ``schedule`` defaults to the silver schedule of ``x``; a stream batch passes
    its own rows and is judged against the stored tables of ``x``.  ``people`` may
    bring more columns about each person; these are kept.
    """
    if schedule is None:
        shifts = x.shifts("scheduled_wc_desc", "assignment_status")
    else:
        shifts = schedule.groupBy("employee_id", "work_date", "scheduled_wc_code").agg(
            F.max("scheduled_wc_desc").alias("scheduled_wc_desc"), F.max("assignment_status").alias("assignment_status"))
    people = (_people(x) if people is None else people).withColumn("in_people", F.lit(True))
    rows = needs_of(x, shifts.join(apart(people, "location"), "employee_id", "left")).withColumn("in_people", F.coalesce("in_people", F.lit(False)))
    return rows.withColumnsRenamed({"scheduled_wc_code": "work_center_id", "scheduled_wc_desc": "work_center_desc"}).drop("descr")


def requirement_for_shift(x: Extracts) -> DataFrame:
    return requirements_wide(x).select(
        "employee_id", "work_date", "work_center_id", "work_center_desc", "qualification_id", "requirement_source"
    )


# ---------------------------------------------------------------- holding state
def out_of_scope(scope: Column, scoped_to: Column, location: Column) -> Column:
    """Whether a site-bound holding was issued for another place than the person's."""
    return scope.isin("SITE_SPECIFIC", "ASSET_SPECIFIC") & (scoped_to != location)


def states_wide(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every holding of a known person and credential with its state at ``as_of``."""
    today = as_date(as_of)
    q = x.qualification.select(
        "qualification_id",
        F.col("name").alias("qualification_name"),
        "is_regulated",
        "scope",
        "renewal_warning_days",
        "requires_supervised_first_performance",
    )
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("employee_location"))
    h = x.holdings.join(q, "qualification_id").join(people, "employee_id")
    state = first_match(
        [
            (F.col("revoked_on") <= today, F.lit("REVOKED")),
            (F.col("expires_on") < today, F.lit("EXPIRED")),
            (out_of_scope(F.col("scope"), F.col("scoped_to"), F.col("employee_location")), F.lit("OUT_OF_SCOPE")),
            (F.col("expires_on") <= F.date_add(today, F.col("renewal_warning_days")), F.lit("EXPIRING")),
        ],
        F.lit("CURRENT"),
    )
    return h.withColumn("state", state).withColumn("days_until_expiry", days_between(F.col("expires_on"), today))


def qualification_state(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return states_wide(x, as_of).select(
        "employee_id",
        "qualification_id",
        "issued_on",
        "expires_on",
        "revoked_on",
        "revoked_reason",
        "scoped_to",
        "employee_location",
        "state",
        "days_until_expiry",
    )


def best_states(states: DataFrame) -> DataFrame:
    """One holding per (person, credential): best state, then latest expiry (never first), then latest issue."""
    rank = F.lit(len(STATE_ORDER_BEST))
    for pos, name in reversed(list(enumerate(STATE_ORDER_BEST))):
        rank = F.when(F.col("state") == name, F.lit(pos)).otherwise(rank)
    ranked = states.withColumn("_state_rank", rank)
    best = first_per_key(
        ranked,
        ["employee_id", "qualification_id"],
        [
            Order("_state_rank"),
            Order("expires_on", descending=True, nulls_first=True),
            Order("issued_on", descending=True),
        ],
    )
    return best.drop("_state_rank")


# ---------------------------------------------------------------- experience
def _worked_rows(x: Extracts) -> DataFrame:
    """Worked schedule rows (repeats kept): actual center, else scheduled."""
    s = x.shifts("assignment_status", "actual_wc_code").filter(F.col("assignment_status") != "SCHEDULED")
    return s.select(
        "employee_id", "work_date", F.coalesce("actual_wc_code", "scheduled_wc_code").alias("work_center_id")
    )


def worked_days(x: Extracts) -> DataFrame:
    return _worked_rows(x).distinct()


def holdings_by_person(x: Extracts) -> DataFrame:
    """One row per person: ``held``, the holdings of each credential."""
    dates = F.struct("issued_on", "expires_on", "revoked_on")
    return by_key(lists_per_pair(x.holdings, dates), "qualification_id", F.col("rows"), "held")


def lists_per_pair(holdings: DataFrame, columns: Column) -> DataFrame:
    return holdings.groupBy("employee_id", "qualification_id").agg(F.collect_list(columns).alias("rows"))


def was_held(day: str = "work_date") -> Column:
    """Whether one of the person's holdings of ``qualification_id`` covered ``day``; false if there is none."""
    rows = F.col("held")[F.col("qualification_id")]
    covers = F.exists(rows, lambda h: held_on(h["issued_on"], h["expires_on"], h["revoked_on"], F.col(day)))
    return F.coalesce(covers, F.lit(False))


def _exercised_rows(x: Extracts) -> DataFrame:
    """Worked rows × work-center requirements in force, kept when a holding covered the day."""
    people = _people(x).select("employee_id", "location").join(holdings_by_person(x), "employee_id")
    worked = _worked_rows(x).withColumnRenamed("work_center_id", "scheduled_wc_code").join(apart(people, "location"), "employee_id")
    needed = needs_of(x, worked, ("WORK_CENTER",))
    return needed.filter(was_held()).select("employee_id", "work_date", "qualification_id", "location")


def exercised_credentials(x: Extracts) -> DataFrame:
    """Credentials exercised on a worked day while held that day; location = present site."""
    return _exercised_rows(x).distinct()


def _first_worked(x: Extracts) -> DataFrame:
    # min over repeated rows equals min over distinct days: no de-duplication pass
    return _worked_rows(x).groupBy("employee_id", "work_center_id").agg(F.min("work_date").alias("first_worked_on"))


def _first_exercised(x: Extracts) -> DataFrame:
    # location is the person's present site for every row of a person, so the
    # site-bound test reduces to "the person has a location" (applied later)
    return (
        _exercised_rows(x)
        .groupBy("employee_id", "qualification_id")
        .agg(F.min("work_date").alias("first_exercised_on"))
    )


def with_first_worked(x: Extracts, people: DataFrame, how: str = "left") -> DataFrame:
    """``people`` with the map ``first_worked`` from work center to the first day there."""
    first = apart(_first_worked(x).filter("work_center_id is not null"), "work_center_id")
    return people.join(by_key(first, "work_center_id", F.col("first_worked_on"), "first_worked"), "employee_id", how)


def with_experience(x: Extracts, people: DataFrame) -> DataFrame:
    """``people`` with the first day at each work center and the first use of each credential."""
    first = apart(_first_exercised(x), "qualification_id")
    exercised = by_key(first, "qualification_id", F.col("first_exercised_on"), "first_exercised")
    return with_first_worked(x, people).join(exercised, "employee_id", "left")


def new_at_work_center() -> Column:
    first = F.col("first_worked")[F.col("work_center_id")]
    return first.isNull() | (first >= F.col("work_date"))


def with_first_time_flags(x: Extracts, reqs: DataFrame) -> DataFrame:
    """Add both first-time flags to requirement rows that carry their people's experience."""
    scope = x.qualification.select("qualification_id", F.col("scope").alias("_scope"))
    first = F.col("first_exercised")[F.col("qualification_id")]
    experienced = (
        first.isNotNull()
        & (first < F.col("work_date"))
        & F.col("_scope").isNotNull()
        & ((F.col("_scope") == "PORTABLE") | F.col("location").isNotNull())
    )
    return (
        reqs.join(scope, "qualification_id", "left")
        .withColumn("first_time_at_work_center", new_at_work_center())
        .withColumn("first_time_performing", ~experienced)
        .drop("first_worked", "first_exercised", "_scope")
    )


def first_time_at_work_center(x: Extracts) -> DataFrame:
    people = with_first_worked(x, _people(x), "full")
    return requirements_wide(x, people=people).select(*REQUIREMENT_KEY, new_at_work_center().alias("first_time_at_work_center"))


def first_time_performing(x: Extracts) -> DataFrame:
    reqs = requirements_wide(x, people=with_experience(x, _people(x))).filter(F.col("in_people"))
    return with_first_time_flags(x, reqs).select(*REQUIREMENT_KEY, "first_time_performing")


# ---------------------------------------------------------------- verdict
def judged_needs(x: Extracts, holdings: DataFrame, schedule: DataFrame | None = None) -> DataFrame:
    """Requirement rows of people in the roster with first-time flags, ledger status and credential columns.

    ``holdings`` has one row per person with the map ``held`` from credential to holdings, which is kept.
    All that is known of a person comes as one row, so the schedule is joined once.
    """
    ledger = x.ledger.select(*LEDGER_KEY, "status").dropna(subset=LEDGER_KEY)
    center = F.struct("qualification_id", "work_center_id")
    people = with_experience(x, _people(x)).join(holdings, "employee_id", "left").join(
        by_key(ledger, center, F.col("status"), "ledger"), "employee_id", "left")
    q = x.qualification.select(
        "qualification_id",
        F.col("name").alias("qualification_name"),
        "is_regulated",
        "regulation_reference",
        "requires_supervised_first_performance",
    )
    reqs = with_first_time_flags(x, requirements_wide(x, schedule, people).filter(F.col("in_people")))
    return reqs.withColumn("first_performance_status", F.col("ledger")[center]).drop("ledger").join(q, "qualification_id", "left")


def clearance_wide(
    x: Extracts, as_of: dt.date = DEFAULT_AS_OF, mode: str = "all", schedule: DataFrame | None = None
) -> DataFrame:
    """Requirement rows × matching holdings with flags, ledger status and verdict.

    ``mode="all"`` keeps one row per matching holding (renewal chains fan out);
    ``mode="best"`` first keeps each person's best holding per credential.
    """
    states = states_wide(x, as_of)
    if mode == "best":
        states = best_states(states)
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    held = lists_per_pair(states, F.struct(*STATE_COLUMNS))
    needs = judged_needs(x, by_key(held, "qualification_id", F.col("rows"), "held"), schedule)
    rows = (
        needs.select("*", F.explode_outer(F.col("held")[F.col("qualification_id")]).alias("_h"))
        .select("*", "_h.*")
        .withColumn("qualification_state", F.coalesce(F.col("state"), F.lit("MISSING")))
        .drop("held", "_h", "state", "assignment_status")
    )
    verdict = first_match(
        [
            (F.col("qualification_state").isin(*BLOCKING_STATES), F.lit("NOT_CLEARED")),
            (
                F.coalesce(F.col("requires_supervised_first_performance"), F.lit(False))
                & F.col("first_time_performing")
                & (F.col("first_performance_status").isNull() | (F.col("first_performance_status") == "PENDING")),
                F.lit("SUPERVISION_REQUIRED"),
            ),
            (F.col("qualification_state") == "EXPIRING", F.lit("CLEARED_EXPIRING")),
        ],
        F.lit("CLEARED"),
    )
    return rows.withColumn("clearance", verdict)


SHIFT_CLEARANCE_COLUMNS = [
    "employee_id",
    "work_date",
    "work_center_id",
    "qualification_id",
    "issued_on",
    "requirement_source",
    "first_time_at_work_center",
    "first_time_performing",
    "qualification_state",
    "expires_on",
    "days_until_expiry",
    "first_performance_status",
    "clearance",
]


def clearance_for_schedule(x: Extracts, rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF, mode: str = "best"
                           ) -> DataFrame:
    """Verdicts for the given schedule rows, with experience taken from the stored schedule of ``x``."""
    return clearance_wide(x, as_of, mode, schedule=rows)


def shift_clearance(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, mode: str = "all") -> DataFrame:
    return clearance_wide(x, as_of, mode).select(*SHIFT_CLEARANCE_COLUMNS)


def shift_clearance_best(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return clearance_wide(x, as_of, "best").select(
        "employee_id",
        "work_date",
        "work_center_id",
        "qualification_id",
        "issued_on",
        "qualification_state",
        "first_time_performing",
        "clearance",
    )


def reason_column(as_of: dt.date) -> F.Column:
    """Plain-language reason in verdict precedence."""
    today = as_date(as_of)
    name = F.coalesce(F.col("qualification_name"), F.col("qualification_id"))
    state = F.col("qualification_state")
    return first_match(
        [
            (state == "MISSING", F.concat(F.lit("No record of "), name)),
            (
                state == "EXPIRED",
                F.concat(name, F.lit(" lapsed "), days_between(today, F.col("expires_on")).cast("string"),
                         F.lit(" days ago")),
            ),
            (
                state == "REVOKED",
                F.concat(name, F.lit(" revoked: "), F.coalesce(F.col("revoked_reason"), F.lit("no reason recorded"))),
            ),
            (
                state == "OUT_OF_SCOPE",
                F.concat(name, F.lit(" is authorized for "), F.col("scoped_to"), F.lit(", not "), F.col("location")),
            ),
            (
                F.col("clearance") == "SUPERVISION_REQUIRED",
                F.concat(
                    F.lit("First time performing "),
                    name,
                    F.lit(", in "),
                    F.col("work_center_desc"),
                    F.lit(". Supervised performance required."),
                ),
            ),
            (
                state == "EXPIRING",
                F.concat(name, F.lit(" expires in "), F.col("days_until_expiry").cast("string"), F.lit(" days")),
            ),
        ],
        F.lit("Current"),
    )


def clearance_reason(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    wide = clearance_wide(x, as_of)
    return wide.select(
        "employee_id",
        "work_date",
        "work_center_id",
        "qualification_id",
        "issued_on",
        "clearance",
        reason_column(as_of).alias("reason"),
    )


def worst_verdict_per_person(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = shift_clearance(x, as_of).filter(F.col("work_date") > as_date(as_of))
    c = F.col("clearance")
    return rows.groupBy("employee_id", "work_date").agg(
        verdict_of_rank(F.min(verdict_rank(c))).alias("worst_clearance"),
        F.count_if(c == "NOT_CLEARED").alias("n_not_cleared"),
        F.count_if(c == "SUPERVISION_REQUIRED").alias("n_supervision"),
        F.count_if(c == "CLEARED_EXPIRING").alias("n_expiring"),
        F.count_if(c == "CLEARED").alias("n_cleared"),
        F.array_sort(F.collect_list(F.struct("work_center_id", "qualification_id", "clearance"))).alias(
            "requirements"
        ),
    )


def held_on_day(x: Extracts) -> DataFrame:
    """Point-in-time: was each scheduled work-center credential held on the day itself."""
    people = _people(x).select("employee_id", "location").join(holdings_by_person(x), "employee_id", "left")
    needs = needs_of(x, x.shifts().join(apart(people, "location"), "employee_id"), ("WORK_CENTER",))
    return needs.groupBy("work_date", "location", "employee_id", "qualification_id").agg(F.max(was_held()).alias("held"))
