"""Typed, validated, de-duplicated tables built from the raw extracts.

Each builder returns a :class:`~workwarrant.operators.quality.Split`: the silver
rows, the quarantined rows tagged with the rule they failed, and per-rule
counts.  Raw text arrives with CSV habits (surrounding blanks, ``''`` for
missing), so every text column is trimmed and blanks become NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workwarrant.functions.columns import clean_text
from workwarrant.operators.dedupe import Order, first_per_key
from workwarrant.operators.quality import Rule, Split, quality_split


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and turn blank text into NULL."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(clean_text(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _not_null(*names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def parse_number(column: str) -> Column:
    """Text hours (``'8'``, ``'7.5'``, ``'8.0 '``, ``''``, ``'n/a'``) to double; bad text to NULL."""
    return F.expr(f"try_cast(nullif(trim(`{column}`), '') AS double)")


def parse_flag(column: str) -> Column:
    """``'true'``/``'false'`` in any case to boolean, anything else NULL."""
    text = F.lower(F.trim(F.col(column)))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def silver_qualification(raw: DataFrame) -> Split:
    split = quality_split(clean_strings(raw), [Rule("has_id", _not_null("qualification_id"))])
    split.kept = first_per_key(split.kept, ["qualification_id"], [])
    return split


def silver_people(raw: DataFrame) -> Split:
    """One row per person id; inactive people stay and are counted by a warn rule."""
    split = quality_split(
        clean_strings(raw),
        [
            Rule("has_id", _not_null("id")),
            Rule("active_paystatus", F.col("paystatus") == "A", action="warn"),
        ],
    )
    order = [Order(c) for c in ["paystatus", "deptname", "name", "locationname", "descr", "supvid", "email"]]
    split.kept = first_per_key(split.kept, ["id"], order)
    return split


def silver_holdings(raw: DataFrame, tasks: int | None = None) -> Split:
    """Credential holdings, one row per issue, dealt by person over ``tasks``; inverted windows quarantined."""
    split = quality_split(
        clean_strings(raw),
        [
            Rule("has_id", _not_null("employee_id", "qualification_id", "issued_on")),
            Rule(
                "valid_window",
                F.col("expires_on").isNull() | (F.col("expires_on") > F.col("issued_on")),
            ),
        ],
    )
    order = [
        Order("expires_on", descending=True, nulls_first=True),
        Order("revoked_on"),
        Order("revoked_reason"),
        Order("scoped_to"),
        Order("evidence_reference"),
    ]
    rows = split.kept.repartition(*([tasks] if tasks else []), "employee_id")
    split.kept = first_per_key(rows, ["employee_id", "qualification_id", "issued_on"], order)
    return split


def silver_requirements(raw: DataFrame, key: str = "work_center_id") -> Split:
    """Effective-dated requirements; ``key`` is the work center or the job title."""
    split = quality_split(
        clean_strings(raw),
        [
            Rule("has_id", _not_null(key, "qualification_id", "effective_from")),
            Rule(
                "valid_window",
                F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")),
            ),
        ],
    )
    split.kept = first_per_key(
        split.kept,
        [key, "qualification_id", "effective_from"],
        [Order("effective_to", descending=True, nulls_first=True)],
    )
    return split


def typed_schedule(raw: DataFrame) -> DataFrame:
    """Schedule rows with text cleaned and hours, flags parsed (no de-duplication)."""
    return raw.select(
        clean_text("employee_id").alias("employee_id"),
        F.col("work_date"),
        clean_text("scheduled_wc_code").alias("scheduled_wc_code"),
        clean_text("scheduled_wc_desc").alias("scheduled_wc_desc"),
        clean_text("actual_wc_code").alias("actual_wc_code"),
        clean_text("actual_wc_desc").alias("actual_wc_desc"),
        parse_number("scheduled_hours").alias("scheduled_hours"),
        parse_number("worked_hours").alias("worked_hours"),
        parse_number("variance_hours").alias("variance_hours"),
        F.col("wc_count_on_date"),
        parse_flag("has_transfer_on_date").alias("has_transfer_on_date"),
        clean_text("assignment_status").alias("assignment_status"),
        F.col("extracted_at"),
        clean_text("worked_hours").alias("_worked_text"),
    )


SCHEDULE_KEY = ["employee_id", "work_date", "scheduled_wc_code"]


def silver_schedule(raw: DataFrame, columns: list[str] | None = None, tasks: int | None = None) -> Split:
    """One row per (person, day, scheduled center): the latest extract wins.

    Rows are dealt by person before repeats are dropped, so whatever is joined or
    grouped by person next moves them no more.  ``columns`` limits what is kept beside the key;
    ``tasks`` sets over how many tasks the rows are dealt.
    """
    split = quality_split(typed_schedule(raw), [Rule("has_date", _not_null("employee_id", "work_date"))])
    order = [
        Order("extracted_at", descending=True),
        Order("assignment_status"),
        Order("actual_wc_code"),
        Order("_worked_text"),
    ]
    rows = split.kept.repartition(*([tasks] if tasks else []), "employee_id")
    split.kept = first_per_key(rows, SCHEDULE_KEY, order, columns).drop("_worked_text")
    split.rejected = split.rejected.drop("_worked_text")
    return split


def schedule_dedupe_counts(raw: DataFrame) -> DataFrame:
    """Rows, exact repeats and superseded re-extracts among valid schedule rows."""
    typed = typed_schedule(raw).filter(_not_null("employee_id", "work_date")).drop("_worked_text")
    rows = typed.agg(F.count("*").alias("rows"))
    distinct_rows = typed.distinct().agg(F.count("*").alias("distinct_rows"))
    keys = typed.select(*SCHEDULE_KEY).distinct().agg(F.count("*").alias("keys"))
    return (
        rows.crossJoin(distinct_rows)
        .crossJoin(keys)
        .select(
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
            (F.col("distinct_rows") - F.col("keys")).alias("superseded_re_extracts"),
            F.col("keys").alias("silver_rows"),
        )
    )


LEDGER_KEY = ["employee_id", "qualification_id", "work_center_id"]


def current_ledger(changes: DataFrame) -> DataFrame:
    """Latest supervised-first-performance change per (person, credential, center)."""
    return first_per_key(
        changes,
        LEDGER_KEY,
        [Order("recorded_at", descending=True), Order("first_performance_id", descending=True)],
    ).select(
        *LEDGER_KEY,
        "first_performance_id",
        "work_date",
        "status",
        "supervised_by",
        "supervised_on",
        "waived_by",
        "waiver_reason",
        "recorded_at",
    )
