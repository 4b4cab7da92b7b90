"""Batch jobs around the lapse model: train, score and upsert, explain, monitor drift.

A fitted model is kept per (extract folder, seed) for the life of the Python
process, so several reports of one run share a single fit; the fitted model is
also saved under the session's working folder with its version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.operators.versioned import keyed_upsert, read_latest, write_version
from workwarrant.plans import lapse
from workwarrant.session import saved, tag, work_dir
from workwarrant.sources.extracts import Extracts

_FITTED: dict[tuple[str, int], tuple[PipelineModel, DataFrame, DataFrame]] = {}
SOURCES = ["employee_qualification", "hr_employee", "qualification", "training_enrolment", "schedule_history"]


def model_folder(x: Extracts, seed: int) -> str:
    """Where the model of these extracts, as they are now, is stored."""
    return work_dir(x.spark, f"models/lapse/{tag(x.folder, x.stamp(*SOURCES))}/{lapse.model_version(seed)}")


def fitted(x: Extracts, seed: int = 42) -> tuple[PipelineModel, DataFrame, DataFrame]:
    key = (model_folder(x, seed), seed)
    if key not in _FITTED:
        model, train, test = lapse.fit_model(x, seed)
        model.write().overwrite().save(f"{key[0]}/model")
        _FITTED[key] = (model, train, test)
        feature_importance(x, seed).write.mode("overwrite").parquet(f"{key[0]}/importance")
    return _FITTED[key]


def lapse_model_training(x: Extracts, seed: int = 42) -> DataFrame:
    model, train, test = fitted(x, seed)
    metrics = lapse.metrics_of(lapse.score(model, test))
    counts = train.agg(F.count("*").alias("train_rows")).crossJoin(test.agg(F.count("*").alias("test_rows")))
    return counts.crossJoin(metrics).select(
        F.lit(lapse.model_version(seed)).alias("model_version"),
        "train_rows",
        "test_rows",
        "roc_auc",
        "precision",
        "recall",
        "f1",
        "tn",
        "fp",
        "fn",
        "tp",
    )


def classifier_metrics(x: Extracts, seed: int = 42) -> DataFrame:
    model, _, test = fitted(x, seed)
    return lapse.metrics_of(lapse.score(model, test))


def feature_importance(x: Extracts, seed: int = 42) -> DataFrame:
    model, _, _ = fitted(x, seed)
    rows = lapse.importances_of(model)
    total = sum(w for _, w in rows) or 1.0
    df = x.spark.createDataFrame([(f, float(w) / total) for f, w in rows], "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w))


def scored_pairs(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Imputed features at ``as_of`` with the rounded lapse score."""
    model, _, _ = fitted(x, seed)
    imputed = lapse.feature_impute(x, as_of)
    return lapse.score(model, imputed).withColumn("lapse_risk", F.round("p", 4)).drop("p")


def lapse_scoring_run(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42, table: str | None = None
                      ) -> DataFrame:
    """Score every pair, explain the score, upsert into the risk table; return this run's rows."""
    scored = lapse.explanation_columns(scored_pairs(x, as_of, seed))
    rows = scored.select(
        "employee_id",
        "qualification_id",
        "lapse_risk",
        "risk_explanation",
        F.lit(lapse.model_version(seed)).alias("model_version"),
        F.lit(as_of).cast("date").alias("scored_on"),
    )
    rows = saved(rows)
    root = table or risk_table(x)
    base = read_latest(x.spark, root)
    write_version(keyed_upsert(base, rows, ["employee_id", "qualification_id"]), root)
    run = read_latest(x.spark, root).join(rows.select("employee_id", "qualification_id"), ["employee_id", "qualification_id"], "left_semi")
    write_version(highest(run).withColumn("scored_on", F.lit(as_of)), f"{root}-report")
    return run


def risk_table(x: Extracts) -> str:
    """Folder of the keyed lapse-risk table for one extract folder."""
    return work_dir(x.spark, f"tables/lapse_risk/{tag(x.folder)}")


def risk_on(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The scores of the scoring run at ``as_of``, which is made if there was none."""
    stored = read_latest(x.spark, risk_table(x))
    scored = stored.filter(F.col("scored_on") == F.lit(as_of)) if stored is not None else None
    if scored is None or scored.isEmpty():
        scored = lapse_scoring_run(x, as_of)
    return scored.select("employee_id", "qualification_id", "lapse_risk")


def value_explanation(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    scored = lapse.explanation_columns(scored_pairs(x, as_of, seed))
    return scored.select("employee_id", "qualification_id", "lapse_risk", "factors", "risk_explanation")


def top_risk(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42, n: int = 12) -> DataFrame:
    return highest(scored_pairs(x, as_of, seed), n)


def highest(scored: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` highest scores in order, each with the mean of all."""
    mean = scored.agg(F.avg("lapse_risk").alias("mean_risk"))
    top = (
        scored.orderBy(F.col("lapse_risk").desc(), "employee_id", "qualification_id")
        .limit(n)
        .withColumn(
            "rank",
            F.row_number().over(Window.orderBy(F.col("lapse_risk").desc(), "employee_id", "qualification_id")),
        )
    )
    return top.crossJoin(mean).select("rank", "employee_id", "qualification_id", "lapse_risk", "mean_risk")


def factor_attribution(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42, k: int = 3) -> DataFrame:
    """Baseline-substitution attribution: score change when one feature is set to its training median.

    Not additive: contributions need not sum to the score.
    """
    model, train, _ = fitted(x, seed)
    medians = train.agg(
        *[F.expr(f"percentile(`{f}`, 0.5)").alias(f) for f in lapse.FEATURES]
    ).first().asDict()
    imputed = lapse.feature_impute(x, as_of)
    wide = lapse.score(model, imputed).withColumnRenamed("p", "s")
    for f in lapse.FEATURES:
        # the row with this feature at its median is scored beside the row itself, which keeps its own value
        swapped = wide.withColumn("_own", F.col(f)).withColumn(f, F.lit(float(medians[f])))
        wide = lapse.score(model, swapped).withColumnsRenamed({"p": f"_alt_{f}"}).withColumn(f, F.col("_own")).drop("_own")
    phrases = F.array(*[lapse._phrase_struct(f, F.col(f)) for f in lapse.FEATURES])
    items = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                (F.col("s") - F.col(f"_alt_{f}")).alias("contribution"),
                phrases[i]["phrase"].alias("phrase"),
            )
            for i, f in enumerate(lapse.FEATURES)
        ]
    )
    positive = F.round("s", 4) >= lapse.RISK_FLOOR
    agreeing = F.filter(
        items,
        lambda it: F.when(positive, it["contribution"] > 0).otherwise(it["contribution"] < 0),
    )
    ordered = F.array_sort(
        agreeing,
        lambda a, b: F.when(F.abs(a["contribution"]) > F.abs(b["contribution"]), F.lit(-1))
        .when(F.abs(a["contribution"]) < F.abs(b["contribution"]), F.lit(1))
        .when(a["feature"] < b["feature"], F.lit(-1))
        .when(a["feature"] > b["feature"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return wide.select("employee_id", "qualification_id", F.slice(ordered, 1, k).alias("top_factors"))


def drift_monitor_run(
    x: Extracts,
    as_of: dt.date = DEFAULT_AS_OF,
    baseline: dt.date = lapse.BASELINE_AS_OF,
    seed: int = 42,
    table: str | None = None,
) -> DataFrame:
    """PSI per feature and of the model's scores, an overall row, bands; written with its run date."""
    model, _, _ = fitted(x, seed)
    expected = lapse.feature_impute(x, baseline)
    actual = lapse.feature_impute(x, as_of)
    feats = lapse.psi_of(lapse._long(expected, lapse.FEATURES), lapse._long(actual, lapse.FEATURES))
    e_scores = lapse.score(model, expected).select(F.lit("score").alias("feature"), F.col("p").alias("v"))
    a_scores = lapse.score(model, actual).select(F.lit("score").alias("feature"), F.col("p").alias("v"))
    rows = feats.unionByName(lapse.psi_of(e_scores, a_scores))
    overall = rows.agg(F.lit("overall").alias("feature"), F.max("psi").alias("psi"))
    report = lapse.band_columns(rows.unionByName(overall))
    root = table or work_dir(x.spark, f"tables/drift_report/{tag(x.folder)}")
    write_version(report.withColumn("run_on", F.lit(as_of).cast("date")), root)
    return report
