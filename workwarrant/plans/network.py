"""Network readiness: cover per site and credential, where to develop it, training.

Readiness rolls the point-in-time roster up per (site, person) and then per
site; cover depth counts valid holdings per (site, credential) in demand; the
development list ranks non-holders at thin sites.  Top-N per gap uses
``row_number() <= n``, which Spark plans as a partial per-task limit before
the shuffle, so a site with a large share of people cannot flood one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, HELD_STATES, as_date, days_between, first_match, pct
from workwarrant.operators.sizing import broadcast_if_small
from workwarrant.plans.clearance import clearance_wide, states_wide
from workwarrant.plans.roster import renewal_worklist, site_roster
from workwarrant.sources.extracts import Extracts

THIN_STATES = ["NO_COVER", "SINGLE_POINT", "THIN"]


def _roster_people(x: Extracts, as_of: dt.date) -> DataFrame:
    """Per (location, person) on the regulated roster: fully covered and gap flags."""
    r = site_roster(x, as_of).filter(F.col("is_regulated"))
    st = F.col("qualification_state")
    return r.groupBy("location", "employee_id").agg(
        F.min(st.isin(*HELD_STATES)).alias("fully_covered"),
        F.max(st.isin("MISSING", "EXPIRED", "REVOKED", "OUT_OF_SCOPE")).alias("has_gap"),
    )


def site_readiness(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    per_site = _roster_people(x, as_of).groupBy("location").agg(
        F.count("*").alias("people_assessed"),
        F.count_if("fully_covered").alias("people_covered"),
        F.count_if("has_gap").alias("people_with_gap"),
    )
    expiring = renewal_worklist(x, as_of).groupBy("location").agg(F.count("*").alias("expiring_90"))
    sites = x.site.select("site_id", F.col("locationname").alias("location"), "rollout_status")
    out = (
        sites.join(per_site, "location", "left")
        .join(expiring, "location", "left")
        .withColumn("expiring_90", F.coalesce("expiring_90", F.lit(0)).cast("bigint"))
        .withColumn("coverage_pct", pct(F.col("people_covered"), F.col("people_assessed"), 0))
    )
    readiness = first_match(
        [
            (F.col("people_assessed").isNull(), F.lit("NOT_ONBOARDED")),
            (F.col("people_with_gap") > 0, F.lit("ACTION_REQUIRED")),
            (F.col("expiring_90") > 0, F.lit("WATCH")),
        ],
        F.lit("CLEAR"),
    )
    return out.withColumn("readiness", readiness).select(
        "site_id",
        "location",
        "rollout_status",
        "people_assessed",
        "people_covered",
        "people_with_gap",
        "expiring_90",
        "coverage_pct",
        "readiness",
    )


def cover_state(n: Column) -> Column:
    return first_match(
        [(n == 0, F.lit("NO_COVER")), (n == 1, F.lit("SINGLE_POINT")), (n <= 3, F.lit("THIN"))],
        F.lit("ADEQUATE"),
    )


def coverage_depth(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Demand (site, credential) in use today vs valid holdings there (holdings, not people)."""
    today = as_date(as_of)
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    wc = x.wc_requirements
    demand = (
        x.assignment.select("employee_id", "work_center_id")
        .join(people, "employee_id")
        .alias("a")
        .join(
            wc.alias("r"),
            (F.col("a.work_center_id") == F.col("r.work_center_id"))
            & (F.col("r.effective_to").isNull() | (F.col("r.effective_to") > today)),
        )
        .select("a.location", "r.qualification_id")
        .distinct()
        .join(
            x.qualification.select("qualification_id", F.col("name").alias("qualification_name"), "is_regulated"),
            "qualification_id",
        )
    )
    supply = (
        states_wide(x, as_of)
        .filter(F.col("state").isin(*HELD_STATES) & F.col("employee_location").isNotNull())
        .groupBy(F.col("employee_location").alias("location"), "qualification_id")
        .agg(F.count("*").alias("qualified_now"))
    )
    out = demand.join(supply, ["location", "qualification_id"], "left").withColumn(
        "qualified_now", F.coalesce("qualified_now", F.lit(0)).cast("bigint")
    )
    return out.withColumn("cover_state", cover_state(F.col("qualified_now"))).select(
        "location", "qualification_id", "qualification_name", "is_regulated", "qualified_now", "cover_state"
    )


def credential_opportunity(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Non-holders at thin sites with four facts, a route and a readiness score."""
    today = as_date(as_of)
    gaps = coverage_depth(x, as_of).filter(F.col("is_regulated") & F.col("cover_state").isin(*THIN_STATES))
    active = x.active_people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    h = x.holdings
    valid = h.filter(F.col("revoked_on").isNull() & (F.col("expires_on").isNull() | (F.col("expires_on") > today)))
    candidates = (
        gaps.select("location", "qualification_id", "cover_state")
        .join(active, "location")
        .join(valid.select("employee_id", "qualification_id"), ["employee_id", "qualification_id"], "left_anti")
    )
    held = (
        states_wide(x, as_of)
        .filter(F.col("is_regulated") & F.col("state").isin(*HELD_STATES))
        .groupBy("employee_id")
        .agg(F.count("*").alias("credentials_held"))
    )
    assigned = (
        x.assignment.select("employee_id", "work_center_id")
        .join(x.wc_requirements.select("work_center_id", "qualification_id"), "work_center_id")
        .select("employee_id", "qualification_id")
        .distinct()
        .withColumn("assigned", F.lit(True))
    )
    history = h.groupBy("employee_id", "qualification_id").agg(
        F.max(F.col("revoked_on").isNotNull()).alias("previously_revoked"),
        F.max(F.when(F.col("revoked_on").isNotNull(), F.struct("revoked_on", "revoked_reason"))).alias("_last"),
        F.max(F.col("revoked_on").isNull() & (F.col("expires_on") <= today)).alias("lapsed_only"),
    )
    rows = (
        candidates.join(held, "employee_id", "left")
        .join(assigned, ["employee_id", "qualification_id"], "left")
        .join(history, ["employee_id", "qualification_id"], "left")
        .select(
            "location",
            "qualification_id",
            "employee_id",
            "cover_state",
            F.coalesce("credentials_held", F.lit(0)).cast("bigint").alias("credentials_held"),
            F.coalesce("assigned", F.lit(False)).alias("assigned"),
            F.coalesce("previously_revoked", F.lit(False)).alias("previously_revoked"),
            F.col("_last.revoked_reason").alias("revoked_reason"),
            F.coalesce("lapsed_only", F.lit(False)).alias("lapsed_only"),
        )
    )
    route = first_match(
        [
            (F.col("lapsed_only"), F.lit("RENEW")),
            (F.col("previously_revoked"), F.lit("REQUALIFY_AFTER_REVOCATION")),
        ],
        F.lit("TRAIN"),
    )
    score = (
        F.col("lapsed_only").cast("bigint") * 50
        + F.col("assigned").cast("bigint") * 40
        + F.col("credentials_held") * 10
        - F.col("previously_revoked").cast("bigint") * 100
    )
    return rows.withColumn("route", route).withColumn("readiness_score", score)


def opportunity_top_n(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    w = Window.partitionBy("location", "qualification_id").orderBy(
        F.col("readiness_score").desc(), F.col("employee_id")
    )
    ranked = credential_opportunity(x, as_of).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "location", "qualification_id", "rank", "employee_id", "readiness_score", "route"
    )


def upcoming_training(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    today = as_date(as_of)
    sessions = x.sessions
    site = x.site.select("site_id", F.col("locationname").alias("location"))
    enrolled = (
        x.enrolment.filter(F.col("status").isin("ENROLLED", "ATTENDED"))
        .groupBy("session_id")
        .agg(F.count("*").alias("enrolled"))
    )
    gaps = (
        site_roster(x, as_of)
        .filter(~F.col("qualification_state").isin(*HELD_STATES))
        .select("location", "qualification_id", "employee_id")
        .distinct()
        .groupBy("location", "qualification_id")
        .agg(F.count("*").alias("would_close_gaps"))
    )
    thin = (
        coverage_depth(x, as_of)
        .filter(F.col("cover_state").isin("NO_COVER", "SINGLE_POINT"))
        .select("location", "qualification_id")
        .withColumn("relieves_thin_cover", F.lit(True))
    )
    q = x.qualification.select("qualification_id", "is_regulated")
    out = (
        sessions.join(site, "site_id", "left")
        .join(enrolled, "session_id", "left")
        .join(gaps, ["location", "qualification_id"], "left")
        .join(thin, ["location", "qualification_id"], "left")
        .join(q, "qualification_id", "left")
    )
    has_q = F.col("qualification_id").isNotNull()
    return out.select(
        "session_id",
        "qualification_id",
        F.coalesce("is_regulated", F.lit(False)).alias("is_regulated"),
        "audience",
        "location",
        "starts_on",
        days_between(F.col("starts_on"), today).alias("days_away"),
        F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"),
        F.when(has_q, F.coalesce("would_close_gaps", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "would_close_gaps"
        ),
        F.when(has_q, F.coalesce("relieves_thin_cover", F.lit(False))).otherwise(F.lit(False)).alias(
            "relieves_thin_cover"
        ),
    )


def training_summary(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = upcoming_training(x, as_of)
    return t.groupBy("audience").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("would_close_gaps") > 0).alias("closing_gaps"),
        F.count_if("relieves_thin_cover").alias("relieving_thin"),
        F.count_if(F.col("days_away").between(0, 30)).alias("next_30_days"),
    )


def program_rollup(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One-row network summary; coverage is rounded half to even."""
    r = site_readiness(x, as_of)
    site = x.site.select("site_id", "rollout_status", "headcount_estimate")
    rs = r.drop("rollout_status").join(site, "site_id")
    onboarded = F.coalesce(F.col("people_assessed"), F.lit(0)) > 0
    sites = rs.agg(
        F.count("*").alias("sites_total"),
        F.count_if(F.col("rollout_status") == "LIVE").alias("sites_live"),
        F.count_if(F.col("rollout_status") == "IN_FLIGHT").alias("sites_in_flight"),
        F.count_if(F.col("rollout_status") == "PLANNED").alias("sites_planned"),
        F.count_if(onboarded).alias("sites_onboarded"),
        F.coalesce(F.sum(F.coalesce("headcount_estimate", F.lit(0))), F.lit(0)).cast("bigint").alias(
            "workforce_estimate"
        ),
        F.coalesce(F.sum(F.when(onboarded, F.col("people_assessed"))), F.lit(0)).cast("bigint").alias(
            "people_assessed"
        ),
        F.coalesce(F.sum(F.when(onboarded, F.col("people_covered"))), F.lit(0)).cast("bigint").alias(
            "people_covered"
        ),
        F.coalesce(F.sum(F.when(onboarded, F.col("people_with_gap"))), F.lit(0)).cast("bigint").alias(
            "people_with_gap"
        ),
    ).withColumn("coverage_pct", pct(F.col("people_covered"), F.col("people_assessed"), 0, half_even=True))
    tomorrow = clearance_wide(x, as_of).filter(F.col("work_date") == F.date_add(as_date(as_of), 1))
    people_flags = tomorrow.groupBy("employee_id").agg(
        F.max(F.col("clearance") == "NOT_CLEARED").alias("b"),
        F.max(F.col("clearance") == "SUPERVISION_REQUIRED").alias("s"),
    )
    tom = people_flags.agg(
        F.count_if("b").alias("blocked_tomorrow"), F.count_if("s").alias("supervision_tomorrow")
    )
    return sites.crossJoin(tom)


def thin_cover_report(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = coverage_depth(x, as_of).filter(F.col("is_regulated") & (F.col("cover_state") != "ADEQUATE"))
    return rows.select("location", "qualification_id", "qualification_name", "qualified_now", "cover_state").orderBy(
        "qualified_now",
        F.col("qualification_name").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        "qualification_id",
    )


# ------------------------------------------------------------------ access scope
def default_grants(x: Extracts, crew: str = "E0000000000") -> DataFrame:
    """The sample principal: the location with the most people, and one supervisor's crew."""
    sizes = x.people.filter("locationname is not null").groupBy("locationname").count()
    site = sizes.orderBy(F.desc("count"), "locationname").limit(1).select(
        F.lit("SITE").alias("scope_type"), F.col("locationname").alias("scope_value")
    )
    crew_row = x.spark.createDataFrame([("CREW", crew)], "scope_type string, scope_value string")
    return site.unionByName(crew_row)


def scope_filter(
    df: DataFrame, grants: DataFrame, location_col: str = "location", supervisor_col: str = "supervisor_id"
) -> DataFrame:
    """Rows a principal's grants allow: ALL, SITE by location, CREW by supervisor.

    A semi join against the (size-checked, broadcast) grant list: each row is
    kept once however many grants match, and NULL never matches.
    """
    g = broadcast_if_small(grants.select("scope_type", "scope_value"), max_rows=10_000).alias("g")
    d = df.alias("d")
    cond = (
        (F.col("g.scope_type") == "ALL")
        | ((F.col("g.scope_type") == "SITE") & (F.col(f"d.{location_col}") == F.col("g.scope_value")))
        | ((F.col("g.scope_type") == "CREW") & (F.col(f"d.{supervisor_col}") == F.col("g.scope_value")))
    )
    return d.join(g, cond, "left_semi")


def viewer_scope_filter(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, grants: DataFrame | None = None) -> DataFrame:
    grants = default_grants(x) if grants is None else grants
    rows = site_roster(x, as_of).select(
        "location", "employee_id", "supervisor_id", "qualification_id", "issued_on", "qualification_state"
    )
    return scope_filter(rows, grants)


def visible_location_filter(
    x: Extracts, as_of: dt.date = DEFAULT_AS_OF, grants: DataFrame | None = None
) -> DataFrame:
    visible = viewer_scope_filter(x, as_of, grants).select("location").filter(F.col("location").isNotNull())
    return (
        site_readiness(x, as_of)
        .join(visible.distinct(), "location", "left_semi")
        .select("site_id", "location", "readiness")
    )


def principal_list(x: Extracts) -> DataFrame:
    """Available grants in a fixed order: ALL, then each site, then each supervisor's crew."""
    all_row = x.spark.createDataFrame([("ALL", "*", 0)], "scope_type string, scope_value string, _o int")
    sites = x.site.select(F.lit("SITE").alias("scope_type"), F.col("locationname").alias("scope_value"),
                          F.lit(1).alias("_o"))
    crews = (
        x.people.filter(F.col("supvid").isNotNull())
        .select(F.lit("CREW").alias("scope_type"), F.col("supvid").alias("scope_value"), F.lit(2).alias("_o"))
        .distinct()
    )
    return all_row.unionByName(sites).unionByName(crews).orderBy("_o", "scope_value").drop("_o")
