"""Stream queries as functions of ``(spark, folder)``.

Each keeps its landing table and checkpoint under the session's working
folder, named after the source, so calling it again resumes from the last
committed batch instead of reading everything twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.session import tag, work_dir
from workwarrant.sources.extracts import Extracts
from workwarrant.streaming import schedule


def _home(spark: SparkSession, job: str, source: str) -> str:
    return work_dir(spark, f"streams/{job}/{tag(source)}")


def schedule_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/schedule_history.parquet"
    home = _home(spark, "schedule_raw", source)
    return schedule.ingest_raw(spark, source, f"{home}/table", f"{home}/checkpoint")


def schedule_lateness_by_day(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/schedule_history.parquet"
    home = _home(spark, "schedule_lateness", source)
    return schedule.lateness_by_day(spark, source, f"{home}/table", f"{home}/checkpoint")


def daily_hours_stream(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/schedule_history.parquet"
    home = _home(spark, "daily_hours", source)
    return schedule.daily_hours(spark, source, home, f"{home}/checkpoint")


def clearance_alert_stream(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    source = f"{folder.rstrip('/')}/schedule_history.parquet"
    home = _home(spark, f"clearance_alerts_{as_of.isoformat()}", source)
    stored = Extracts(spark, folder)
    return schedule.clearance_alerts(spark, source, stored, f"{home}/table", f"{home}/checkpoint", as_of)
