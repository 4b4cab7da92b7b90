"""Credential cards and signed acknowledgments.

A card gathers, per active person, the header, every holding in state order,
the latest practical evaluations, signatures, the next scheduled shift, current
work centers and counters — one grouped pass per section, joined on the person, so no person's rows ever leave their key.
Acknowledgments are append-only signed records; a correction supersedes a row
rather than editing it, so "live" means not superseded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, HELD_STATES, as_date, held_on
from workwarrant.operators.chains import follow_links
from workwarrant.operators.numbering import with_new_ids
from workwarrant.plans.clearance import states_wide
from workwarrant.plans.findings import evaluations_overdue
from workwarrant.sources.extracts import Extracts

# Card order of holding states: what needs attention first.
CARD_STATE_ORDER = ["REVOKED", "EXPIRED", "OUT_OF_SCOPE", "EXPIRING", "CURRENT"]
# Statement templates of the two backfilled kinds.
RECEIPT_TEMPLATE = "I received and understand the authorization for {subject}."
ATTESTATION_TEMPLATE = "I completed {subject} and will follow it."


def credential_card(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    today = as_date(as_of)
    rank = F.lit(len(CARD_STATE_ORDER))
    for pos, name in reversed(list(enumerate(CARD_STATE_ORDER))):
        rank = F.when(F.col("state") == name, F.lit(pos)).otherwise(rank)
    states = states_wide(x, as_of).withColumn("_rank", rank)
    creds = states.groupBy("employee_id").agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct("_rank", "qualification_name", "qualification_id", "issued_on", "state",
                             "expires_on", "days_until_expiry", "is_regulated")
                )
            ),
            lambda s: s.dropFields("_rank"),
        ).alias("credentials"),
        F.count_if(F.col("state").isin(*HELD_STATES) & F.col("is_regulated")).alias("regulated_held"),
        F.count_if(F.col("state") == "EXPIRING").alias("expiring"),
        F.count_if(F.col("state") == "EXPIRED").alias("expired"),
        F.count_if(F.col("state") == "REVOKED").alias("revoked"),
        F.count_if(F.col("state") == "OUT_OF_SCOPE").alias("out_of_scope"),
    )
    shifts = (
        x.schedule.filter(F.col("work_date") > today)
        .groupBy("employee_id")
        .agg(F.min(F.struct("work_date", F.col("scheduled_wc_code").alias("work_center_id"),
                            F.col("scheduled_wc_desc").alias("work_center_desc"))).alias("next_shift"))
    )
    centers = x.assignment.groupBy("employee_id").agg(
        F.array_sort(F.collect_set("work_center_id")).alias("current_work_centers")
    )
    people = x.active_people.select(
        F.col("id").alias("employee_id"),
        "name",
        F.col("locationname").alias("location"),
        F.col("descr").alias("job_description"),
        F.col("deptname").alias("department"),
        F.col("supvid").alias("supervisor_id"),
    )
    pair = ["employee_id", "qualification_id"]
    latest = x.evaluations.groupBy(*pair).agg(F.max(F.struct("evaluated_on", "practical_evaluation_id", "outcome", "evaluator_name")).alias("e"))
    overdue = evaluations_overdue(x, as_of).withColumn("overdue", F.lit(True))
    evaluated = latest.join(overdue, pair, "full").groupBy("employee_id").agg(F.array_sort(F.collect_list(F.struct(
        "qualification_id", "e.evaluated_on", "e.outcome", "e.evaluator_name", F.coalesce("overdue", F.lit(False)).alias("overdue")
    ))).alias("evaluations"))
    signed = live(x.acknowledgments).groupBy("employee_id").agg(F.sort_array(F.collect_list(F.struct(
        F.to_date("signed_on").alias("signed_on"), "acknowledgment_id", "kind", "subject", F.col("proxy_for").isNotNull().alias("by_proxy")
    )), asc=False).alias("signatures"))
    out = people
    for section in (creds, shifts, centers, evaluated, signed):
        out = out.join(section, "employee_id", "left")
    listed = lambda section, name: F.coalesce(name, F.array().cast(section.schema[name].dataType)).alias(name)
    return out.select(
        "employee_id",
        "name",
        "location",
        "job_description",
        "department",
        "supervisor_id",
        listed(creds, "credentials"),
        listed(evaluated, "evaluations"),
        listed(signed, "signatures"),
        "next_shift",
        listed(centers, "current_work_centers"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["regulated_held", "expiring", "expired", "revoked", "out_of_scope"]],
    )


def live(records: DataFrame) -> DataFrame:
    """Signed records that no other one corrects."""
    return records.filter("superseded_by is null and signed_on is not null")


def unsigned(earned: DataFrame, records: DataFrame, subject: str) -> DataFrame:
    """Rows of ``earned`` for whose person and ``subject`` nothing was signed on ``earned_on`` or later."""
    last = records.filter(F.col(subject).isNotNull()).groupBy("employee_id", subject).agg(F.max(F.to_date("signed_on")).alias("signed"))
    rows = earned.join(last, ["employee_id", subject], "left")
    return rows.filter(F.col("signed").isNull() | (F.col("signed") < F.col("earned_on"))).drop("signed")


def receipts_due(x: Extracts, records: DataFrame) -> DataFrame:
    """Unrevoked holdings without a signed receipt, as rows to add."""
    subject = x.qualification.select("qualification_id", F.col("name").alias("subject"))
    issued = x.holdings.filter("revoked_on is null").select("employee_id", "qualification_id", F.col("issued_on").alias("earned_on")).distinct()
    due = unsigned(issued, records, "qualification_id").join(subject, "qualification_id")
    return due.withColumn("kind", F.lit("TRAINING_RECEIPT")).withColumn("statement", F.replace(F.lit(RECEIPT_TEMPLATE), F.lit("{subject}"), F.col("subject")))


def attestations_due(status_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Completed compliance learning without a signed attestation, as rows to add."""
    done = status_rows.filter("category = 'COMPLIANCE' and status = 'COMPLETE'")
    due = unsigned(done.select("employee_id", "policy_id", F.col("title").alias("subject"), F.col("completed_on").alias("earned_on")).distinct(), records, "policy_id")
    return due.withColumn("kind", F.lit("POLICY_ATTESTATION")).withColumn("statement", F.replace(F.lit(ATTESTATION_TEMPLATE), F.lit("{subject}"), F.col("subject")))


def acknowledgment_backfill(x: Extracts, records: DataFrame, status_rows: DataFrame) -> DataFrame:
    """The stored ``records`` and, under new ids, the receipts and attestations that they lack.

    A second run adds nothing.
    """
    people = x.people.select(F.col("id").alias("employee_id"), F.col("name").alias("signed_by_name"), F.col("locationname").alias("location"))
    due = receipts_due(x, records).unionByName(attestations_due(status_rows, records), allowMissingColumns=True).join(people, "employee_id")
    used = records.agg(F.max("acknowledgment_id")).first()[0] or 0
    new = with_new_ids(due.withColumn("signed_on", F.col("earned_on").cast("timestamp")).withColumn("method", F.lit("BACKFILL")).drop("earned_on"), used, "acknowledgment_id")
    new = new.withColumn("document_ref", F.concat(F.lit("BACKFILL-"), F.col("acknowledgment_id")))
    return records.unionByName(new, allowMissingColumns=True)


def acknowledgment_standing(records: DataFrame) -> DataFrame:
    """For each record the one that stands in its place after all corrections, and how many there were.

    Both are null where a correction never landed, or where corrections name each other in a circle.
    """
    links = records.select(F.col("acknowledgment_id").alias("id"), F.col("superseded_by").alias("next"))
    stands = follow_links(links).select(F.col("id").alias("acknowledgment_id"), F.col("end").alias("standing_id"), F.col("steps").alias("corrections"))
    return records.select("acknowledgment_id", "document_ref").join(stands, "acknowledgment_id", "left")


def acknowledgment_live(x: Extracts, records: DataFrame) -> DataFrame:
    """Signed records that stand, with the person and whether somebody signed for them."""
    people = x.people.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
    return live(records).join(people, "employee_id", "left").select(
        "acknowledgment_id", "document_ref", "employee_id", "employee_name", "location", "kind", "subject",
        F.to_date("signed_on").alias("signed_on"), F.col("proxy_for").isNotNull().alias("by_proxy"),
    )


def missing_acknowledgment(x: Extracts, records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Regulated holdings valid today for which no standing record was signed since they were issued."""
    regulated = x.qualification.filter("is_regulated").select("qualification_id", F.col("name").alias("subject"))
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    valid = x.holdings.filter(held_on(F.col("issued_on"), F.col("expires_on"), F.col("revoked_on"), as_date(as_of)))
    rows = valid.withColumn("earned_on", F.col("issued_on")).join(regulated, "qualification_id").join(people, "employee_id")
    return unsigned(rows, live(records), "qualification_id").select("employee_id", "location", "qualification_id", "subject", "issued_on", "expires_on")
