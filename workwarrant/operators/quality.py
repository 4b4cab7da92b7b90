"""Named row rules: drop or warn, with counts.

A rule is a boolean column that must be true for a good row.  ``drop`` rules
send failing rows (a NULL result counts as failing) to the quarantine frame
tagged with the first failed rule; ``warn`` rules keep the row and are only
counted.  Counts come from one aggregate over the input, so a split costs a
single extra pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    check: Column
    action: str = "drop"  # "drop" or "warn"


@dataclass
class Split:
    kept: DataFrame
    rejected: DataFrame
    counts: DataFrame


def _passes(check: Column) -> Column:
    return F.coalesce(check, F.lit(False))


def quality_split(df: DataFrame, rules: list[Rule]) -> Split:
    """Apply ``rules``; return kept rows, quarantined rows and per-rule counts."""
    drops = [r for r in rules if r.action == "drop"]
    failed_rule = F.lit(None).cast("string")
    for rule in reversed(drops):
        failed_rule = F.when(~_passes(rule.check), F.lit(rule.name)).otherwise(failed_rule)
    tagged = df.withColumn("_failed_rule", failed_rule)
    kept = tagged.filter(F.col("_failed_rule").isNull()).drop("_failed_rule")
    rejected = tagged.filter(F.col("_failed_rule").isNotNull()).withColumnRenamed("_failed_rule", "failed_rule")
    if rules:
        aggs = [F.count_if(~_passes(r.check)).alias(r.name) for r in rules]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{r.name}', '{r.action}', `{r.name}`" for r in rules)
        counts = wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, action, violations)")
    else:
        counts = df.sparkSession.createDataFrame([], "rule string, action string, violations bigint")
    return Split(kept=kept, rejected=rejected, counts=counts)
