"""Who answered which alert: responses applied to the stored alerts, in any order and any number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.operators.versioned import insert_if_absent, read_latest, write_version
from workwarrant.session import tag, work_dir
from workwarrant.sources.extracts import Extracts

SUBJECT = ["employee_id", "qualification_id", "work_center_id"]
ANSWER = ["acknowledged_by", "acknowledged_at", "resolution"]
ALERT_COLUMNS = ["alert_id", *SUBJECT, "work_date", "raised_at"]


def alerts_and_responses(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending first performances as alerts, and supervised or waived ones as responses to them."""
    alerts = ledger.filter("status = 'PENDING'").withColumnsRenamed({"first_performance_id": "alert_id", "recorded_at": "raised_at"})
    done = ledger.filter(F.col("status").isin("SUPERVISED", "WAIVED"))
    by = F.when(F.col("status") == "SUPERVISED", F.col("supervised_by")).otherwise(F.col("waived_by"))
    responses = done.select(F.col("first_performance_id").alias("response_id"), *SUBJECT, by.alias("acknowledged_by"), F.col("recorded_at").alias("acknowledged_at"), F.col("status").alias("resolution"))
    return alerts.select(ALERT_COLUMNS), responses


def unanswered(alerts: DataFrame) -> DataFrame:
    """New alerts with room for an answer: ``response_id`` and its columns, all null."""
    nothing = {"response_id": "long", "acknowledged_by": "string", "acknowledged_at": "timestamp", "resolution": "string"}
    return alerts.select("*", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])


def apply_responses(alerts: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``alerts`` with the latest answer to each, and the responses that no alert waits for.

    An answer is taken whole from the response with the latest ``acknowledged_at``, ties to the
    larger ``response_id``.  The stored answer takes part in the choice, so batches may come
    in any order, split anyhow, or twice.  No alert is added.
    """
    answer = F.struct("acknowledged_at", "response_id", "acknowledged_by", "resolution")
    latest = responses.groupBy(*SUBJECT).agg(F.max(answer).alias("new"))
    stored = F.when(F.col("response_id").isNotNull(), answer)
    best = alerts.join(latest, SUBJECT, "left").withColumn("best", F.greatest(stored, "new"))
    updated = best.select(*ALERT_COLUMNS, *[F.col("best")[c].alias(c) for c in ("response_id", *ANSWER)])
    return updated, responses.join(alerts.select(SUBJECT).distinct(), SUBJECT, "left_anti")


def alert_response_apply(x: Extracts, batches: int = 3, root: str | None = None) -> DataFrame:
    """Apply all responses to the stored alerts in ``batches``; set aside those to unknown alerts.

    Alerts and responses set aside are kept as versioned tables under ``root``.  Responses set
    aside earlier are tried again, in case their alert has come since.
    """
    root = root or work_dir(x.spark, f"tables/alert_response/{tag(x.folder)}")
    alerts, responses = alerts_and_responses(x.raw("first_performance"))
    stored = read_latest(x.spark, f"{root}/alerts")
    write_version(unanswered(alerts) if stored is None else insert_if_absent(stored, unanswered(alerts), ["alert_id"]), f"{root}/alerts")
    for batch in range(batches):
        arrived = responses.filter(F.pmod(F.xxhash64("response_id"), F.lit(batches)) == batch)
        waiting = read_latest(x.spark, f"{root}/set_aside")
        arrived = arrived if waiting is None else insert_if_absent(waiting, arrived, ["response_id"])
        updated, unknown = apply_responses(read_latest(x.spark, f"{root}/alerts"), arrived)
        write_version(updated, f"{root}/alerts")
        write_version(unknown, f"{root}/set_aside")
    return read_latest(x.spark, f"{root}/alerts").select(*ALERT_COLUMNS, *ANSWER)
