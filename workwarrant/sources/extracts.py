"""Lazy access to the raw extracts of one folder and their silver forms.

``Extracts(spark, folder)`` reads ``<folder>/<entity>.parquet`` with the declared
schema.  Silver frames are built on first use and shared by every rule of one
query, so a plan that needs the silver schedule twice holds one subplan that
Spark can reuse (exchange reuse) instead of two different ones.  Fixed-size
dimensions are broadcast only after a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workwarrant.operators.sizing import broadcast_if_small, tasks_for
from workwarrant.sources import silver
from workwarrant.sources.schemas import RAW_SCHEMAS


class Extracts:
    """Raw and silver tables of one extract folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", persist: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.persist = persist
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persist a silver fact if this was asked for.

        By default nothing is kept, so files that land later are seen, and filters and
        column choices reach the scan.  A run that reads a fact many times may ask for it,
        and must call ``release`` at its end.
        """
        if not self.persist:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop the persisted silver facts of this folder."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def path(self, entity: str) -> str:
        return f"{self.folder}/{entity}.{self.fmt}"

    def raw(self, entity: str) -> DataFrame:
        reader = self.spark.read.schema(RAW_SCHEMAS[entity])
        if self.fmt == "csv":
            return reader.option("header", True).csv(self.path(entity))
        return reader.format(self.fmt).load(self.path(entity))

    def stamp(self, *entities: str) -> str:
        """A text that changes when files of these entities do: their number, size and latest change."""
        jvm, found = self.spark.sparkContext._jvm, []
        for entity in entities:
            path = jvm.org.apache.hadoop.fs.Path(self.path(entity))
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            size = fs.getContentSummary(path)
            changed = max(f.getModificationTime() for f in [fs.getFileStatus(path), *fs.listStatus(path)])
            found.append(f"{size.getFileCount()}:{size.getLength()}:{changed}")
        return ",".join(found)

    # silver facts (grow with the data)
    @cached_property
    def people_split(self):
        return silver.silver_people(self.raw("hr_employee"))

    @cached_property
    def people(self) -> DataFrame:
        return self._keep(self.people_split.kept)

    @cached_property
    def holdings_split(self):
        raw = self.raw("employee_qualification")
        return silver.silver_holdings(raw, tasks_for(raw))

    @cached_property
    def holdings(self) -> DataFrame:
        return self._keep(self.holdings_split.kept)

    @cached_property
    def schedule_split(self):
        return silver.silver_schedule(self.raw("schedule_history"), tasks=self.schedule_tasks)

    @cached_property
    def schedule_tasks(self) -> int | None:
        return tasks_for(self.raw("schedule_history"))

    @cached_property
    def schedule(self) -> DataFrame:
        return self._keep(self.schedule_split.kept)

    def shifts(self, *columns: str) -> DataFrame:
        """The silver schedule with its key and these columns only."""
        if self.persist:
            return self.schedule.select(*silver.SCHEDULE_KEY, *columns)
        return silver.silver_schedule(self.raw("schedule_history"), list(columns), self.schedule_tasks).kept

    @cached_property
    def ledger(self) -> DataFrame:
        return silver.current_ledger(silver.clean_strings(self.raw("first_performance")))

    @cached_property
    def assignment(self) -> DataFrame:
        return silver.clean_strings(self.raw("current_assignment"))

    @cached_property
    def enrolment(self) -> DataFrame:
        return silver.clean_strings(self.raw("training_enrolment"))

    @cached_property
    def sessions(self) -> DataFrame:
        return silver.clean_strings(self.raw("training_session"))

    @cached_property
    def incidents(self) -> DataFrame:
        return silver.clean_strings(self.raw("recordable_incident"))

    @cached_property
    def evaluations(self) -> DataFrame:
        return silver.clean_strings(self.raw("practical_evaluation"))

    @cached_property
    def acknowledgments(self) -> DataFrame:
        return silver.clean_strings(self.raw("acknowledgment"))

    # dimensions of fixed size: broadcast after a size check
    @cached_property
    def qualification(self) -> DataFrame:
        raw = self.raw("qualification")
        return broadcast_if_small(silver.silver_qualification(raw).kept, bound=raw)

    @cached_property
    def site(self) -> DataFrame:
        raw = self.raw("site")
        return broadcast_if_small(silver.clean_strings(raw), bound=raw)

    @cached_property
    def wc_requirements_split(self):
        return silver.silver_requirements(self.raw("workcenter_requirement"), "work_center_id")

    @cached_property
    def wc_requirements(self) -> DataFrame:
        return broadcast_if_small(self.wc_requirements_split.kept, bound=self.raw("workcenter_requirement"))

    @cached_property
    def job_requirements_split(self):
        return silver.silver_requirements(self.raw("job_requirement"), "job_description")

    @cached_property
    def job_requirements(self) -> DataFrame:
        return broadcast_if_small(self.job_requirements_split.kept, bound=self.raw("job_requirement"))

    @cached_property
    def requirement_lookup(self) -> DataFrame:
        """Both requirement kinds in one table keyed by (source, req_key)."""
        wc = self.wc_requirements_split.kept.select(
            F.lit("WORK_CENTER").alias("source"),
            F.col("work_center_id").alias("req_key"),
            "qualification_id",
            "effective_from",
            "effective_to",
        )
        job = self.job_requirements_split.kept.select(
            F.lit("JOB").alias("source"),
            F.col("job_description").alias("req_key"),
            "qualification_id",
            "effective_from",
            "effective_to",
        )
        bound = self.raw("workcenter_requirement").select("qualification_id").unionByName(
            self.raw("job_requirement").select("qualification_id")
        )
        return broadcast_if_small(wc.unionByName(job), bound=bound)

    @cached_property
    def requirement_lists(self) -> DataFrame:
        """``requirement_lookup`` with one row per (source, req_key): the list ``required``."""
        rows = self.requirement_lookup.groupBy("source", "req_key").agg(
            F.collect_list(F.struct("qualification_id", "effective_from", "effective_to")).alias("required"))
        return broadcast_if_small(rows, bound=self.requirement_lookup.select("source"))

    @cached_property
    def active_people(self) -> DataFrame:
        return self.people.filter(F.col("paystatus") == "A")
