"""Audit readiness: high-hazard authorization, outreach cards, practical evaluations,
competent-person designations, the per-person training matrix, audit findings,
written programs and the site checklist.

Every per-person section is aggregated on the person and left-joined to the
roster.  A matrix row lists all objections to a person, so findings about people
are one pass over the matrix.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date, first_match
from workwarrant.plans.findings import evaluations_overdue
from workwarrant.plans.network import coverage_depth
from workwarrant.plans.roster import credential_counts, sorted_list_text
from workwarrant.plans.runs import export_csv
from workwarrant.sources.extracts import Extracts

#: What may be found wrong, the gravest first, and how grave it is.
SEVERITY = {
    "CREDENTIAL": "HIGH", "HAZWORK": "HIGH", "PRACTICAL_EVALUATION": "MEDIUM", "HAZCOM": "MEDIUM",
    "COMPETENT_PERSON": "MEDIUM", "WRITTEN_PROGRAM": "MEDIUM", "OUTREACH": "LOW",
}
#: Outreach courses and what their card's columns begin with.
COURSES = {"OSHA_10": "card10", "OSHA_30": "card30"}
EXPIRING_DAYS = 60


def hazwork_status_of(hazwork: DataFrame, x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    today = as_date(as_of)
    status = first_match(
        [
            (~F.coalesce(F.col("is_safety_related"), F.lit(False)), F.lit("NOT_APPLICABLE")),
            (F.col("qualified_on").isNull(), F.lit("NOT_QUALIFIED")),
            (F.col("expires_on").isNotNull() & (F.col("expires_on") < today), F.lit("EXPIRED")),
            (
                F.col("last_oversight_on").isNull()
                | (F.col("last_oversight_on") < F.add_months(today, -F.col("oversight_months"))),
                F.lit("OVERSIGHT_OVERDUE"),
            ),
            (F.col("expires_on").isNotNull() & (F.col("expires_on") <= F.date_add(today, EXPIRING_DAYS)),
             F.lit("EXPIRING")),
        ],
        F.lit("QUALIFIED"),
    )
    people = x.people.select(
        F.col("id").alias("employee_id"), F.col("name").alias("employee_name"),
        F.col("locationname").alias("location"), F.col("descr").alias("job_description"),
    )
    return hazwork.join(people, "employee_id").withColumn("hazwork_status", status)


def outreach_pivot(cards: DataFrame) -> DataFrame:
    """One row per person: date, serial and trainer of the latest 10-hour and 30-hour cards."""
    latest = F.max(F.struct("completed_on", "card_serial", "trainer_name"))
    wide = cards.groupBy("employee_id").pivot("course", list(COURSES)).agg(latest)
    return wide.select("employee_id", *[
        F.col(f"{course}.{c}").alias(f"{short}_{name}")
        for course, short in COURSES.items()
        for c, name in (("completed_on", "on"), ("card_serial", "serial"), ("trainer_name", "trainer"))
    ])


def practical_overdue(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per person, the names of credentials whose practical evaluation is overdue."""
    names = x.qualification.select("qualification_id", "name")
    return evaluations_overdue(x, as_of).join(names, "qualification_id").groupBy("employee_id").agg(
        sorted_list_text(F.collect_set("name")).alias("practical_overdue"), F.count("*").alias("evaluations_overdue"),
    )


def competent_for(designations: DataFrame) -> DataFrame:
    open_ = designations.filter(F.col("ended_on").isNull())
    return open_.groupBy("employee_id").agg(
        F.array_join(F.array_sort(F.collect_list("hazard_category")), ", ").alias("competent_for")
    )


def mentions(column: str, *words: str) -> Column:
    """Whether a text has any of some words, in any case; a missing text has none."""
    return F.coalesce(F.lower(column).rlike("|".join(words)), F.lit(False))


def training_matrix(x: Extracts, cards: DataFrame, designations: DataFrame, hazwork: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each active person's training record and ``objections``: all that an inspector would object to, the gravest first.

    ``status`` is the first objection, or ``IN_ORDER``.
    """
    who = x.active_people.select(
        F.col("id").alias("employee_id"), F.col("name").alias("worker"), F.col("descr").alias("job_title"), F.col("deptname").alias("department"),
        F.col("locationname").alias("location"), F.col("supvname").alias("supervisor"), "hazcom_trained_on",
        (mentions("descr", "supervisor", "manager") | mentions("careerleveldescription", "supervisor", "leadership")).alias("supervisory_role"),
    )
    authorized = hazwork_status_of(hazwork, x, as_of).filter("is_safety_related").select(
        "employee_id", F.struct("craft", F.col("hazwork_status").alias("state"), "expires_on").alias("authorization")
    )
    record = who
    for part in (credential_counts(x, as_of), practical_overdue(x, as_of), outreach_pivot(cards), competent_for(designations), authorized):
        record = record.join(part, "employee_id", "left")
    record = record.fillna(0, ["required_count", "held_count", "evaluations_overdue"])
    wrong = {
        "CREDENTIAL": F.col("held_count") < F.col("required_count"),
        "HAZWORK": F.col("authorization.state").isin("EXPIRED", "OVERSIGHT_OVERDUE", "NOT_QUALIFIED"),
        "PRACTICAL_EVALUATION": F.col("evaluations_overdue") > 0,
        "HAZCOM": F.col("hazcom_trained_on").isNull(),
        "OUTREACH": F.col("card30_on").isNull() & (F.col("supervisory_role") | F.col("card10_on").isNull()),
    }
    objections = F.array_compact(F.array(*[F.when(wrong[kind], kind) for kind in SEVERITY if kind in wrong]))
    record = record.withColumn("objections", objections).withColumn("status", F.coalesce(F.get("objections", F.lit(0)), F.lit("IN_ORDER")))
    return record.withColumnsRenamed({"required_count": "credentials_required", "held_count": "credentials_held", "missing_list": "not_held"})


def training_matrix_csv_export(matrix: DataFrame, folder: str) -> DataFrame:
    """Write the matrix as one CSV file for inspectors, and return the file read back as text."""
    yes = lambda c: F.when(c, "yes").otherwise("no")
    return export_csv(matrix.select(
        "employee_id", "worker", "job_title", "department", "location", "supervisor", yes(F.col("supervisory_role")).alias("supervisory_role"),
        yes(F.col("hazcom_trained_on").isNotNull()).alias("hazcom_trained"), "credentials_held", "credentials_required", "not_held", "practical_overdue", "status",
    ), folder)


def written_program_overdue(programs: DataFrame, x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    today = as_date(as_of)
    site = x.site.select("site_id", F.col("locationname").alias("location"))
    due = F.add_months(F.col("last_reviewed_on"), F.col("review_months"))
    return (
        programs.join(site, "site_id", "left")
        .withColumn("review_due_on", due)
        .filter(F.col("last_reviewed_on").isNull() | (due < today))
        .select("name", "site_id", "location", "qualification_id", "last_reviewed_on", "review_months",
                "review_due_on", "owner_name")
    )


def audit_finding(x: Extracts, matrix: DataFrame, designations: DataFrame, programs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All objections to people, in one pass over the matrix, and those to sites: missing competent persons and stale programs."""
    said = {
        "CREDENTIAL": F.concat(F.lit("Not held: "), F.col("not_held")),
        "HAZWORK": F.concat(F.lit("High-hazard authorization "), F.lower(F.replace("authorization.state", F.lit("_"), F.lit(" ")))),
        "PRACTICAL_EVALUATION": F.concat(F.lit("Practical evaluation overdue: "), F.col("practical_overdue")),
        "HAZCOM": F.lit("No hazard communication training on record"),
        "OUTREACH": F.when(F.col("card10_on").isNull(), "No outreach card on record").otherwise("Supervisor without a 30-hour card"),
    }
    text = first_match([(F.col("family") == kind, words) for kind, words in said.items()], F.lit(None))
    people = matrix.withColumn("family", F.explode("objections")).select("family", "location", "employee_id", F.col("worker").alias("subject"), text.alias("finding"))
    site = x.site.select("site_id", F.col("locationname").alias("location"))
    expert = x.qualification.filter("requires_competent_person").select("qualification_id")
    named = designations.filter("ended_on is null").select("site_id", "qualification_id")
    vacant = coverage_depth(x, as_of).join(expert, "qualification_id").join(site, "location").join(named, ["site_id", "qualification_id"], "left_anti")
    sites = vacant.select(F.lit("COMPETENT_PERSON").alias("family"), "location", F.col("qualification_name").alias("subject"), F.lit("Nobody is designated as competent person").alias("finding"))
    stale = written_program_overdue(programs, x, as_of)
    stale = stale.select(F.lit("WRITTEN_PROGRAM").alias("family"), "location", F.col("name").alias("subject"), F.lit("Review of the written program is overdue").alias("finding"))
    severity = F.create_map(*[F.lit(v) for pair in SEVERITY.items() for v in pair])
    return people.unionByName(sites.unionByName(stale), allowMissingColumns=True).withColumn("severity", severity[F.col("family")])


def site_checklist(x: Extracts, items: DataFrame, results: DataFrame, actions: DataFrame) -> DataFrame:
    """Every site × item with the result of the site's latest checked day (NOT_CHECKED when none)."""
    latest = results.groupBy("site_id").agg(F.max("checked_on").alias("checked_on"))
    day = results.join(latest, ["site_id", "checked_on"])
    sites = x.site.select("site_id", F.col("locationname").alias("location"))
    grid = sites.crossJoin(F.broadcast(items.select("item_id", "area", "standard_ref", "sort_order")))
    out = grid.join(day, ["site_id", "item_id"], "left").join(
        actions.select("corrective_action_id", F.col("description").alias("action"),
                       F.col("status").alias("action_status"), "due_on"),
        "corrective_action_id", "left",
    )
    return out.select(
        "site_id", "location", "item_id", "area", "standard_ref", "sort_order", "checked_on",
        F.coalesce("status", F.lit("NOT_CHECKED")).alias("status"), "field_note", "action", "action_status", "due_on",
    )


def checklist_summary(checklist: DataFrame) -> DataFrame:
    return checklist.agg(
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") != "NOT_CHECKED").alias("checked"),
        F.count("*").alias("items"),
    )


def audit_summary(matrix: DataFrame, findings: DataFrame, incidents: DataFrame, checklist: DataFrame, signed: DataFrame, unsigned: DataFrame) -> DataFrame:
    """Fourteen headline counters: people, those in order, findings by family and severity, incidents, checklist items and signatures."""
    family = lambda kind: F.count_if(F.col("family") == kind)
    parts = [
        matrix.agg(F.count("*").alias("people"), F.count_if(F.col("status") == "IN_ORDER").alias("in_order")),
        findings.agg(*[family(kind).alias(f"{kind.lower()}_findings") for kind in SEVERITY], F.count_if(F.col("severity") == "HIGH").alias("high_findings")),
        incidents.agg(F.count("*").alias("incidents")),
        checklist_summary(checklist).select(F.col("failed").alias("checklist_failed")),
        signed.agg(F.count("*").alias("signatures")),
        unsigned.agg(F.count("*").alias("signatures_missing")),
    ]
    return reduce(DataFrame.crossJoin, parts)


def audit_matrix_ordered(matrix: DataFrame, findings: DataFrame) -> DataFrame:
    """The matrix rows (section 1) and after them the findings (section 2), both the gravest first.

    Findings about a site have no person's name and come last.
    """
    order = lambda column: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, SEVERITY)), F.col(column)), F.lit(0)), F.lit(99))
    people = matrix.withColumn("section", F.lit(1)).withColumn("place", order("status"))
    found = findings.withColumn("section", F.lit(2)).withColumn("place", order("family")).withColumn("worker", F.when(F.col("employee_id").isNotNull(), F.col("subject")))
    rows = people.unionByName(found, allowMissingColumns=True)
    return rows.orderBy("section", F.col("employee_id").isNull(), "place", F.col("worker").asc_nulls_last(), "employee_id", "location", "subject").drop("place")


def glossary_terms(x: Extracts) -> DataFrame:
    """Terms derived from the credential table: the code as abbreviation, name words as common terms."""
    q = x.qualification.select("qualification_id", "name")
    words = q.select(
        "qualification_id", F.explode(F.split(F.lower("name"), r"[^a-z0-9]+")).alias("term")
    ).filter(F.length("term") >= 4).select("qualification_id", "term", F.lit("COMMON").alias("kind"))
    abbrev = q.select("qualification_id", F.col("qualification_id").alias("term"), F.lit("ABBREVIATION").alias("kind"))
    return words.unionByName(abbrev).distinct()


def glossary(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    today = as_date(as_of)
    terms = glossary_terms(x)
    t = terms.groupBy("qualification_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "COMMON", F.col("term")))).alias("common_terms"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "ABBREVIATION", F.col("term")))).alias("abbreviations"),
    )
    open_ = F.col("effective_to").isNull() | (F.col("effective_to") > today)
    wc = x.wc_requirements.filter(open_).groupBy("qualification_id").agg(F.count("*").alias("work_center_requirements"))
    job = x.job_requirements.filter(open_).groupBy("qualification_id").agg(F.count("*").alias("job_requirements"))
    return (
        x.qualification.select("qualification_id", "name")
        .join(t, "qualification_id", "left")
        .join(wc, "qualification_id", "left")
        .join(job, "qualification_id", "left")
        .select(
            "qualification_id", "name", "common_terms", "abbreviations",
            F.coalesce("work_center_requirements", F.lit(0)).cast("bigint").alias("work_center_requirements"),
            F.coalesce("job_requirements", F.lit(0)).cast("bigint").alias("job_requirements"),
        )
    )


def terminology_list(x: Extracts) -> DataFrame:
    q = x.qualification.select("qualification_id", F.col("name").alias("qualification_name"))
    return glossary_terms(x).join(q, "qualification_id").orderBy("term", "qualification_id")
