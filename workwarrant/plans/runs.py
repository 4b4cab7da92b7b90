"""Nightly runs and table maintenance: silver tables, the dated audit record,
ledger upserts, window refreshes, idempotent backfills, requests and exports.

Every writer here is idempotent: a rerun of the same inputs leaves the same
table.  Tables live under a root folder passed in (default: the session's
shared working folder); partitioned writes use dynamic partition overwrite so
only the partitions a run owns are replaced.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date
from workwarrant.operators.dedupe import Order, first_per_key
from workwarrant.operators.quality import Split
from workwarrant.operators.sizing import broadcast_if_small
from workwarrant.operators.versioned import keyed_upsert, read_latest, write_version
from workwarrant.plans import clearance, lapse, marts, roster
from workwarrant.session import saved, tag, work_dir
from workwarrant.sources import silver
from workwarrant.sources.extracts import Extracts
from workwarrant.sources.schemas import RAW_SCHEMAS
from workwarrant.streaming.schedule import ingest_raw

SCHEDULE_COLUMNS = [
    "employee_id",
    "work_date",
    "scheduled_wc_code",
    "scheduled_wc_desc",
    "actual_wc_code",
    "actual_wc_desc",
    "scheduled_hours",
    "worked_hours",
    "variance_hours",
    "wc_count_on_date",
    "has_transfer_on_date",
    "assignment_status",
    "extracted_at",
]


# ---------------------------------------------------------------- silver tables
def silver_root(x: Extracts) -> str:
    return work_dir(x.spark, f"silver/{tag(x.folder)}")


def silver_schedule_history(x: Extracts, root: str | None = None) -> DataFrame:
    """Write the schedule by work date, with what was dropped, replaced or repeated; return what was written."""
    root = root or silver_root(x)
    _write_schedule(x, root)
    return x.spark.read.parquet(f"{root}/silver/schedule_history").select(*SCHEDULE_COLUMNS)


def silver_hr_employee(x: Extracts, root: str | None = None) -> DataFrame:
    root = root or silver_root(x)
    _write_split(x.people_split, root, "hr_employee")
    return x.spark.read.parquet(f"{root}/silver/hr_employee")


def silver_employee_qualification(x: Extracts, root: str | None = None) -> DataFrame:
    root = root or silver_root(x)
    _write_split(x.holdings_split, root, "employee_qualification")
    return x.spark.read.parquet(f"{root}/silver/employee_qualification")


def silver_requirements(x: Extracts, root: str | None = None) -> DataFrame:
    """Write the requirements of work centers and of jobs; return those of work centers."""
    root = root or silver_root(x)
    _write_split(x.wc_requirements_split, root, "workcenter_requirement")
    _write_split(x.job_requirements_split, root, "job_requirement")
    return x.spark.read.parquet(f"{root}/silver/workcenter_requirement")


def _write_split(split: Split, root: str, name: str, partition_by: list[str] | None = None) -> None:
    # rows of one partition meet in one task, or every task would write a file into every partition
    kept = split.kept.repartition(*partition_by) if partition_by else split.kept
    writer = kept.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/silver/{name}")
    split.rejected.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    split.counts.withColumn("table", F.lit(name)).write.mode("overwrite").parquet(f"{root}/rule_counts/{name}")


def _write_schedule(x: Extracts, root: str) -> None:
    _write_split(x.schedule_split, root, "schedule_history", ["work_date"])
    silver.schedule_dedupe_counts(x.raw("schedule_history")).write.mode("overwrite").parquet(
        f"{root}/rule_counts/schedule_dedupe"
    )


def write_silver(x: Extracts, root: str) -> None:
    """Write every silver table with its quarantine and per-rule counts."""
    _write_split(x.people_split, root, "hr_employee")
    _write_split(x.holdings_split, root, "employee_qualification")
    _write_split(x.wc_requirements_split, root, "workcenter_requirement")
    _write_split(x.job_requirements_split, root, "job_requirement")
    _write_schedule(x, root)
    for name, df in [
        ("qualification", silver.silver_qualification(x.raw("qualification")).kept),
        ("site", silver.clean_strings(x.raw("site"))),
        ("first_performance", x.ledger),
        ("current_assignment", x.assignment),
        ("training_session", x.sessions),
        ("training_enrolment", x.enrolment),
        ("recordable_incident", x.incidents),
    ]:
        df.write.mode("overwrite").parquet(f"{root}/silver/{name}")


class SilverExtracts(Extracts):
    """Extracts whose silver tables are read back from a run's written silver folder."""

    def __init__(self, spark: SparkSession, raw_folder: str, silver_root: str):
        super().__init__(spark, raw_folder, persist=False)
        self.silver_root = silver_root.rstrip("/")

    def _silver(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.silver_root}/{name}")

    @cached_property
    def people(self) -> DataFrame:
        return self._silver("hr_employee")

    @cached_property
    def holdings(self) -> DataFrame:
        return self._silver("employee_qualification")

    @cached_property
    def schedule(self) -> DataFrame:
        return self._silver("schedule_history").select(*SCHEDULE_COLUMNS)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._silver("first_performance")

    @cached_property
    def qualification(self) -> DataFrame:
        return broadcast_if_small(self._silver("qualification"))

    @cached_property
    def site(self) -> DataFrame:
        return broadcast_if_small(self._silver("site"))


# ---------------------------------------------------------------- nightly run
AUDIT_COLUMNS = [
    "employee_id",
    "work_date",
    "work_center_id",
    "qualification_id",
    "issued_on",
    "qualification_state",
    "first_time_performing",
    "clearance",
    "reason",
]


def clearance_daily_run(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    """Raw extracts → bronze (incremental, checkpointed) → silver → audit record and gold tables.

    Returns the audit record of ``as_of``; a rerun replaces that date's
    partition instead of adding to it.
    """
    root = (root or work_dir(spark, f"clearance-{tag(folder)}")).rstrip("/")
    bronze = f"{root}/bronze"
    for entity in RAW_SCHEMAS:
        ingest_raw(spark, f"{folder.rstrip('/')}/{entity}.parquet", f"{bronze}/{entity}.parquet",
                   f"{root}/checkpoints/bronze/{entity}", entity)
    write_silver(Extracts(spark, bronze), root)
    x = SilverExtracts(spark, bronze, f"{root}/silver")
    wide = clearance.clearance_wide(x, as_of)
    audit = wide.select(
        *AUDIT_COLUMNS[:-1],
        clearance.reason_column(as_of).alias("reason"),
        F.lit(as_of).cast("date").alias("as_of_date"),
    )
    (
        audit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(f"{root}/gold/audit_record")
    )
    stamp = F.lit(as_of).cast("date").alias("as_of_date")
    for name, df in [
        ("site_coverage", marts.gold_site_coverage(x, as_of)),
        ("first_time_hazardous", marts.gold_first_time_hazardous(x, as_of)),
        ("renewal_worklist", roster.renewal_worklist(x, as_of)),
        ("lapse_features_pair", lapse.gold_lapse_features_pair(x, as_of)),
    ]:
        (
            df.select("*", stamp)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of_date")
            .parquet(f"{root}/gold/{name}")
        )
    record = spark.read.parquet(f"{root}/gold/audit_record")
    return record.filter(F.col("as_of_date") == as_date(as_of)).select(*AUDIT_COLUMNS, "as_of_date")


# ---------------------------------------------------------------- ledger upsert
LEDGER_COLUMNS = [
    "employee_id",
    "qualification_id",
    "work_center_id",
    "first_performance_id",
    "work_date",
    "status",
    "supervised_by",
    "supervised_on",
    "waived_by",
    "waiver_reason",
    "recorded_at",
]


def apply_ledger_changes(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Current status per (person, credential, center): latest recorded change, ties to the larger id."""
    return keyed_upsert(
        base, changes.select(*LEDGER_COLUMNS), silver.LEDGER_KEY, versions=["recorded_at", "first_performance_id"]
    )


def first_performance_ledger_upsert(x: Extracts, batches: int = 3, root: str | None = None) -> DataFrame:
    """Apply the ledger changes in ``batches`` ordered slices (then replay the last one) as table versions."""
    root = root or work_dir(x.spark, f"tables/first_performance_ledger/{tag(x.folder)}")
    changes = silver.clean_strings(x.raw("first_performance")).select(*LEDGER_COLUMNS)
    bucket = F.pmod(F.xxhash64("first_performance_id"), F.lit(batches))
    slices = [changes.filter(bucket == i) for i in range(batches)]
    for part in slices + slices[-1:]:
        base = read_latest(x.spark, root)
        write_version(apply_ledger_changes(base, part), root)
    return read_latest(x.spark, root)


# ---------------------------------------------------------------- window refresh
def _hfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def replace_date_window(spark: SparkSession, table: str, incoming: DataFrame, lo: dt.date, hi: dt.date,
                        column: str = "work_date") -> None:
    """Replace the ``[lo, hi]`` date partitions of ``table`` (made by this library) with ``incoming``.

    Partitions inside the window that the incoming rows do not cover are
    removed; partitions outside it are never touched.  Rerunning is a no-op.
    """
    inside = saved(incoming.filter(F.col(column).between(as_date(lo), as_date(hi))).repartition(column))
    dates = {r[0] for r in inside.select(column).distinct().collect()}
    inside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table)
    jvm = spark.sparkContext._jvm
    root, fs = _hfs(spark, table)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(f"{column}="):
            continue
        day = dt.date.fromisoformat(name.split("=", 1)[1])
        if lo <= day <= hi and day not in dates:
            fs.delete(jvm.org.apache.hadoop.fs.Path(root, name), True)


def forward_schedule_refresh(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 90,
                             root: str | None = None) -> DataFrame:
    """Base schedule (extracted before ``as_of``) with the forward window replaced by the fresh extract."""
    table = root or work_dir(x.spark, f"tables/forward_schedule/{tag(x.folder, as_of)}")
    raw = x.raw("schedule_history")
    cut = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp")
    cols = ["employee_id", "work_date", "scheduled_wc_code", "actual_wc_code", "assignment_status", "extracted_at"]
    base = silver.silver_schedule(raw.filter(F.col("extracted_at") < cut)).kept.select(*cols)
    incoming = saved(silver.silver_schedule(raw.filter(F.col("extracted_at") >= cut)).kept.select(*cols))
    base.repartition("work_date").write.mode("overwrite").partitionBy("work_date").parquet(table)
    lo, hi = as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=horizon)
    replace_date_window(x.spark, table, incoming, lo, hi)
    replace_date_window(x.spark, table, incoming, lo, hi)
    return x.spark.read.parquet(table).select(*cols)


# ---------------------------------------------------------------- backfill
HOLDING_KEY = ["employee_id", "qualification_id", "issued_on"]


def holdings_backfill_if_absent(x: Extracts, cutoff: dt.date = dt.date(2025, 1, 1), root: str | None = None
                                ) -> DataFrame:
    """Base = holdings issued before ``cutoff``; add only issues whose key is absent; twice adds nothing."""
    table = root or work_dir(x.spark, f"tables/holdings_backfill/{tag(x.folder)}")
    cols = ["employee_id", "qualification_id", "issued_on", "expires_on", "revoked_on"]
    raw = x.raw("employee_qualification")
    base = silver.silver_holdings(raw.filter(F.col("issued_on") < as_date(cutoff))).kept.select(*cols)
    new = x.holdings.select(*cols)
    base.write.mode("overwrite").parquet(table)
    for _ in range(2):
        stored = x.spark.read.parquet(table)
        absent = new.join(stored.select(*HOLDING_KEY), HOLDING_KEY, "left_anti")
        absent.checkpoint().write.mode("append").parquet(table)
    return x.spark.read.parquet(table)


# ---------------------------------------------------------------- requests and export
REQUEST_KEY = ["employee_id", "qualification_id", "requested_at"]


def request_rows(x: Extracts, as_of: dt.date, requested_by: str, requested_at: dt.datetime) -> DataFrame:
    """One request per regulated worklist pair (latest-expiring holding of the pair)."""
    regulated = x.qualification.filter(F.col("is_regulated")).select(
        "qualification_id", F.col("name").alias("_name")
    )
    rows = roster.renewal_worklist(x, as_of).join(regulated, "qualification_id")
    rows = first_per_key(
        rows, ["employee_id", "qualification_id"], [Order("expires_on", descending=True, nulls_first=True)]
    )
    days = F.col("days_until_expiry")
    note = F.when(
        days < 0, F.concat(F.col("_name"), F.lit(" lapsed "), (-days).cast("string"), F.lit(" days ago; renewal requested"))
    ).otherwise(F.concat(F.col("_name"), F.lit(" due in "), days.cast("string"), F.lit(" days; renewal requested")))
    return rows.select(
        "employee_id",
        "qualification_id",
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
        F.lit(requested_by).alias("requested_by"),
        "location",
        "supervisor_id",
        "bucket",
        F.lit("OPEN").alias("status"),
        note.alias("note"),
    )


def credentialing_request_append(
    x: Extracts, as_of: dt.date = DEFAULT_AS_OF, requested_by: str = "coordinator",
    requested_at: dt.datetime | None = None, table: str | None = None,
) -> DataFrame:
    """Append this run's requests, skipping keys already in the request table; return the table."""
    requested_at = requested_at or dt.datetime.combine(as_of, dt.time(6, 0))
    table = table or request_table(x)
    new = request_rows(x, as_of, requested_by, requested_at)
    path, fs = _hfs(x.spark, table)
    if fs.exists(path):
        new = new.join(x.spark.read.parquet(table).select(*REQUEST_KEY), REQUEST_KEY, "left_anti")
    new.checkpoint().write.mode("append").parquet(table)
    return x.spark.read.parquet(table)


def request_table(x: Extracts) -> str:
    return work_dir(x.spark, f"tables/credentialing_request/{tag(x.folder)}")


def credentialing_request_view(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    requests = credentialing_request_append(x, as_of)
    people = x.people.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
    q = x.qualification.select("qualification_id", F.col("name").alias("qualification_name"))
    return requests.join(people, "employee_id").join(q, "qualification_id").select(
        "employee_id",
        "qualification_id",
        "requested_at",
        F.to_date("requested_at").alias("requested_on"),
        "employee_name",
        "qualification_name",
        "status",
    )


def export_csv(rows: DataFrame, target: str) -> DataFrame:
    """Write ``rows`` as one CSV file with a header (quotes doubled, NULL empty); return it read back as text."""
    form = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.coalesce(1).write.mode("overwrite").options(**form, dateFormat="yyyy-MM-dd").csv(target)
    schema = ", ".join(f"{c} string" for c in rows.columns)
    return rows.sparkSession.read.schema(schema).options(**form, multiLine=True).csv(target)


EXPORT_COLUMNS = ["employee_id", "qualification_id", "location", "expires_on", "days_until_expiry", "bucket"]


def renewal_csv_export(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Write the worklist as one CSV with header (quotes doubled, NULL empty); return it read back as text."""
    target = folder or work_dir(x.spark, f"exports/renewals/{tag(x.folder, as_of)}")
    rows = roster.renewal_worklist(x, as_of).orderBy("days_until_expiry", "employee_id", "qualification_id")
    return export_csv(rows.select(*EXPORT_COLUMNS), target)


# ---------------------------------------------------------------- constraint report
def constraint_report(x: Extracts) -> DataFrame:
    """Violations of the declared data rules over the raw extracts (repeats count, exact comparisons)."""
    spark = x.spark
    q, site = x.raw("qualification"), x.raw("site")
    wc, job = x.raw("workcenter_requirement"), x.raw("job_requirement")
    hr, h = x.raw("hr_employee"), x.raw("employee_qualification")
    sched, ledger = x.raw("schedule_history"), x.raw("first_performance")
    enrol, inc = x.raw("training_enrolment"), x.raw("recordable_incident")

    def not_in(df: DataFrame, col: str, values: list[str]) -> DataFrame:
        return df.agg(F.count_if(~F.coalesce(F.col(col).isin(*values), F.lit(False))).alias("violations"))

    def window(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.agg(F.count_if(F.col(end) <= F.col(start)).alias("violations"))

    def fk(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
        keys = ref.select(F.col(ref_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
        return df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti").agg(F.count("*").alias("violations"))

    def repeated(df: DataFrame, cols: list[str]) -> DataFrame:
        present = df.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0) if len(cols) > 1 \
            else df.filter(F.col(cols[0]).isNotNull())
        counts = present.groupBy(*cols).agg(F.count("*").alias("n"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))

    rules = [
        ("scope_enum", not_in(q, "scope", ["PORTABLE", "SITE_SPECIFIC", "ASSET_SPECIFIC"])),
        ("rollout_enum", not_in(site, "rollout_status", ["LIVE", "IN_FLIGHT", "PLANNED"])),
        ("wc_window", window(wc, "effective_from", "effective_to")),
        ("job_window", window(job, "effective_from", "effective_to")),
        ("holding_window", window(h, "issued_on", "expires_on")),
        ("holding_credential_fk", fk(h, "qualification_id", q, "qualification_id")),
        ("holding_person_fk", fk(h, "employee_id", hr, "id")),
        ("schedule_person_fk", fk(sched, "employee_id", hr, "id")),
        ("status_enum", not_in(sched, "assignment_status", ["WORKED", "TRANSFERRED", "ABSENT", "SCHEDULED"])),
        ("ledger_status_enum", not_in(ledger, "status", ["PENDING", "SUPERVISED", "WAIVED"])),
        ("person_unique", repeated(hr, ["id"])),
        ("enrolment_unique", repeated(enrol, ["session_id", "employee_id"])),
        ("case_unique", repeated(inc, ["case_number"])),
    ]
    out = None
    for name, df in rules:
        row = df.select(F.lit(name).alias("rule"), F.col("violations").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "rule string, violations bigint")
