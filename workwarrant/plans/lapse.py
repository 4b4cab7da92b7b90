"""Credential lapse risk: features, labels, drift, model, scores and explanations.

All that features and labels take from a person (holdings, renewals, backlog, shifts
ahead of each date) comes as one row, so features for many dates are made without
moving a row for each date.  The label asks, per held regulated credential and monthly
snapshot, whether it lapsed before the person's next job needing it; of the jobs, only
the first of each month is kept for that.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF, as_date, first_match
from workwarrant.operators.ranks import exact_quantiles, with_below
from workwarrant.operators.sampling import stratified_split
from workwarrant.plans.clearance import apart, holdings_by_person, requirement_for_shift, was_held
from workwarrant.session import work_dir
from workwarrant.sources.extracts import Extracts

# Model features in model order.
FEATURES = [
    "days_to_expiry",
    "prior_lapse_count",
    "total_certs_held",
    "training_backlog",
    "schedule_pressure",
    "is_regulated",
    "proactive_renewal_behavior",
]
# Signals walked, in this order, when explaining a score.
EXPLAIN_ORDER = [
    "days_to_expiry",
    "prior_lapse_count",
    "training_backlog",
    "proactive_renewal_behavior",
    "schedule_pressure",
]
BASELINE_AS_OF = dt.date(2025, 3, 31)
SNAPSHOT_FIRST = dt.date(2023, 7, 1)
SNAPSHOT_LAST = dt.date(2025, 6, 1)
LABEL = "lapsed_before_next_hazardous_job"
RISK_FLOOR = 0.33
HIGH_RISK = 0.66


def snapshot_dates(first: dt.date = SNAPSHOT_FIRST, last: dt.date = SNAPSHOT_LAST) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


# ---------------------------------------------------------------- features
def renewal_rows(x: Extracts) -> DataFrame:
    """Unrevoked holdings with their predecessor's expiry in the same (person, credential) chain."""
    chain = Window.partitionBy("employee_id", "qualification_id").orderBy("issued_on")
    h = x.holdings.filter(F.col("revoked_on").isNull())
    return h.withColumn("prev_expires_on", F.lag("expires_on").over(chain))


def renewal_behavior(x: Extracts) -> DataFrame:
    r = renewal_rows(x).filter(F.col("prev_expires_on").isNotNull())
    out = r.groupBy("employee_id").agg(
        F.count("*").alias("renewals"),
        F.count_if(F.col("issued_on") <= F.col("prev_expires_on")).alias("early"),
    )
    return out.withColumn("early_share", F.col("early") / F.col("renewals"))


def facts_by_person(x: Extracts, dates: list[dt.date]) -> DataFrame:
    """One row per person in the roster with an unrevoked holding: all that features take from it.

    ``expiry`` maps each credential to its latest expiry; ``ahead`` holds, for each of
    ``dates``, the shifts of the two weeks from it.
    """
    r = renewal_rows(x).withColumn("_early", F.col("issued_on") <= F.col("prev_expires_on"))
    pairs = r.groupBy("employee_id", "qualification_id").agg(
        F.max("expires_on").alias("last"),
        F.collect_list("expires_on").alias("ends"),
        F.count("prev_expires_on").alias("renewals"),
        F.count_if("_early").alias("early"),
    )
    whole = lambda name: F.sum(name).cast("decimal(20,0)")
    held = pairs.groupBy("employee_id").agg(
        F.map_from_entries(F.collect_list(F.struct("qualification_id", "last"))).alias("expiry"),
        F.flatten(F.collect_list("ends")).alias("ends"),
        F.count("*").alias("total_certs_held"),
        F.round(whole("early") / F.nullif(whole("renewals"), F.lit(0)), 3).cast("double").alias("proactive_renewal_behavior"),
    )
    backlog = (
        x.enrolment.filter(F.col("status").isin("ENROLLED", "WAITLIST"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("training_backlog"))
    )
    day = F.col("work_date")
    fortnight = lambda d: day.between(as_date(d), as_date(d + dt.timedelta(14)))
    ahead = (
        x.shifts()
        .filter(day.between(as_date(min(dates)), as_date(max(dates) + dt.timedelta(14))))
        .groupBy("employee_id")
        .agg(F.array(*[F.count_if(fortnight(d)) for d in dates]).alias("ahead"))
    )
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    return held.join(people, "employee_id").join(backlog, "employee_id", "left").join(ahead, "employee_id", "left")


def feature_columns(dates: list[dt.date]) -> list[Column]:
    """The features of ``qualification_id`` at ``as_of``, which is one of ``dates``, from a row with its person's facts."""
    place = F.array_position(F.array(*[as_date(d) for d in dates]), F.col("as_of")).cast("int")
    lapsed = F.size(F.filter("ends", lambda end: end < F.col("as_of")))
    return [
        F.datediff(F.col("expiry")[F.col("qualification_id")], "as_of").cast("int").alias("days_to_expiry"),
        lapsed.cast("bigint").alias("prior_lapse_count"),
        F.col("total_certs_held"),
        F.coalesce("training_backlog", F.lit(0)).cast("bigint").alias("training_backlog"),
        F.coalesce(F.get("ahead", place - 1), F.lit(0)).cast("bigint").alias("schedule_pressure"),
        F.coalesce("proactive_renewal_behavior", F.lit(0.5)).alias("proactive_renewal_behavior"),
    ]


def features_at(x: Extracts, dates: list[dt.date]) -> DataFrame:
    """Worker-level lapse features per unrevoked (person, credential) pair for every ``as_of`` in ``dates``."""
    q = x.qualification.select("qualification_id", "is_regulated")
    each = facts_by_person(x, dates).withColumn("qualification_id", F.explode(F.map_keys("expiry")))
    rows = each.withColumn("as_of", F.explode(F.array(*[as_date(d) for d in dates]))).join(q, "qualification_id")
    return rows.select("as_of", "employee_id", "qualification_id", "location", "is_regulated", *feature_columns(dates))


def lapse_features(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return features_at(x, [as_of]).drop("as_of")


def impute(features: DataFrame) -> DataFrame:
    """Missing expiry as ten years, other gaps as zero, flags as 0/1; all features double."""
    filled = {
        "days_to_expiry": F.coalesce(F.col("days_to_expiry").cast("double"), F.lit(3650.0)),
        "is_regulated": F.when(F.col("is_regulated"), F.lit(1.0)).otherwise(F.lit(0.0)),
    }
    cols = []
    for c in features.columns:
        if c in filled:
            cols.append(filled[c].alias(c))
        elif c in FEATURES:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        elif c not in ("location",):
            cols.append(F.col(c))
    return features.select(*cols)


def feature_impute(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return impute(lapse_features(x, as_of)).select("employee_id", "qualification_id", *FEATURES)


def gold_lapse_features_pair(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pair-level features as the gold layer defines them (revoked holdings included), empty label."""
    today = as_date(as_of)
    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    q = x.qualification.select("qualification_id", "is_regulated")
    pairs = (
        x.holdings.groupBy("employee_id", "qualification_id")
        .agg(
            F.max("expires_on").alias("_max_exp"),
            F.count("*").alias("total_certs_held"),
            F.count_if(F.col("expires_on") < today).alias("prior_lapse_count"),
        )
        .join(people, "employee_id")
        .join(q, "qualification_id")
    )
    backlog = (
        x.enrolment.filter(F.col("status").isin("ENROLLED", "WAITLIST"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("training_backlog"))
    )
    pressure = (
        x.schedule.filter(F.col("work_date").between(today, F.date_add(today, 14)))
        .groupBy("employee_id")
        .agg(F.count("*").alias("schedule_pressure"))
    )
    out = pairs.join(backlog, "employee_id", "left").join(pressure, "employee_id", "left")
    return out.select(
        "employee_id",
        "qualification_id",
        "location",
        "is_regulated",
        F.datediff("_max_exp", today).cast("int").alias("days_to_expiry"),
        "prior_lapse_count",
        "total_certs_held",
        F.coalesce("training_backlog", F.lit(0)).cast("bigint").alias("training_backlog"),
        F.coalesce("schedule_pressure", F.lit(0)).cast("bigint").alias("schedule_pressure"),
        F.lit(None).cast("boolean").alias(LABEL),
    )


# ---------------------------------------------------------------- label
def _snapshot_before(day: Column) -> Column:
    """Latest month start strictly before ``day``."""
    month = F.trunc(day, "month")
    return F.when(F.dayofmonth(day) == 1, F.add_months(month, -1)).otherwise(month).cast("date")


def lapse_label(x: Extracts, first: dt.date = SNAPSHOT_FIRST, last: dt.date = SNAPSHOT_LAST) -> DataFrame:
    regulated = x.qualification.filter(F.col("is_regulated")).select("qualification_id")
    month = F.least(_snapshot_before(F.col("work_date")), as_date(last))
    jobs = (
        requirement_for_shift(x)
        .join(regulated, "qualification_id", "left_semi")
        .filter(F.col("work_date") > as_date(first))
        .groupBy("employee_id", "qualification_id", month.alias("month"))
        .agg(F.min("work_date").alias("job"))
        .groupBy("employee_id", "qualification_id")
        .agg(F.collect_list("job").alias("jobs"))
    )
    pairs = jobs.join(apart(holdings_by_person(x), F.size("held")), "employee_id")
    rows = pairs.select(
        "employee_id",
        "qualification_id",
        F.explode(F.array(*[as_date(d) for d in snapshot_dates(first, last)])).alias("snapshot_on"),
        "jobs",
        "held",
    )
    coming = F.array_min(F.filter("jobs", lambda job: job > F.col("snapshot_on")))
    rows = rows.filter(was_held(day="snapshot_on")).withColumn("next_job_on", coming).filter("next_job_on is not null")
    return rows.select("employee_id", "qualification_id", "snapshot_on", "next_job_on", (~was_held(day="next_job_on")).alias(LABEL))


# ---------------------------------------------------------------- phrases and explanations
def _phrase_struct(feature: str, v: Column) -> Column:
    n = F.round(v).cast("bigint")
    ns = n.cast("string")

    def st(phrase: Column, state: str) -> Column:
        return F.struct(phrase.alias("phrase"), F.lit(state).alias("state"))

    neutral = st(F.lit(None).cast("string"), "neutral")
    if feature == "days_to_expiry":
        return first_match(
            [
                (v <= 0, st(F.lit("certification already past expiry"), "risk")),
                (v < 60, st(F.concat(F.lit("certification expires in "), ns, F.lit(" days")), "risk")),
                (v >= 3000, st(F.lit("certification does not expire"), "protective")),
            ],
            st(F.concat(F.lit("certification valid for "), ns, F.lit(" more days")), "protective"),
        )
    if feature == "prior_lapse_count":
        word = F.when(n == 1, F.lit("lapse")).otherwise(F.lit("lapses"))
        return F.when(n > 0, st(F.concat(ns, F.lit(" prior "), word, F.lit(" on record")), "risk")).otherwise(
            st(F.lit("no prior lapses"), "protective")
        )
    if feature == "training_backlog":
        word = F.when(n == 1, F.lit("item")).otherwise(F.lit("items"))
        return F.when(n > 0, st(F.concat(ns, F.lit(" overdue training "), word), "risk")).otherwise(
            st(F.lit("no training backlog"), "protective")
        )
    if feature == "schedule_pressure":
        return first_match(
            [
                (v >= 8, st(F.lit("heavy upcoming hazardous schedule"), "risk")),
                (v <= 3, st(F.lit("light upcoming schedule"), "protective")),
            ],
            neutral,
        )
    if feature == "proactive_renewal_behavior":
        return first_match(
            [
                (v < 0.4, st(F.lit("has not renewed ahead of expiry historically"), "risk")),
                (v > 0.6, st(F.lit("renews ahead of expiry"), "protective")),
            ],
            st(F.lit("mixed renewal history"), "neutral"),
        )
    return neutral


def risk_phrases_of(imputed: DataFrame) -> DataFrame:
    """One row per (pair, feature): value, phrase and direction."""
    per_feature = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).alias("value"),
                _phrase_struct(f, F.col(f)).alias("p"),
            )
            for f in FEATURES
        ]
    )
    return imputed.select("employee_id", "qualification_id", F.explode(per_feature).alias("r")).select(
        "employee_id",
        "qualification_id",
        F.col("r.feature").alias("feature"),
        F.col("r.value").alias("value"),
        F.col("r.p.phrase").alias("phrase"),
        F.col("r.p.state").alias("state"),
    )


def risk_phrases(x: Extracts, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return risk_phrases_of(feature_impute(x, as_of))


def explanation_columns(imputed_scored: DataFrame, score: str = "lapse_risk") -> DataFrame:
    """Add ``factors`` and ``risk_explanation`` from the phrases in the score's direction."""
    s = F.col(score)
    want = F.when(s >= RISK_FLOOR, F.lit("risk")).otherwise(F.lit("protective"))
    walked = F.array(*[_phrase_struct(f, F.col(f)) for f in EXPLAIN_ORDER])
    factors = F.slice(
        F.transform(F.filter(walked, lambda p: p["state"] == want), lambda p: p["phrase"]), 1, 3
    )
    level = first_match([(s >= HIGH_RISK, F.lit("High")), (s >= RISK_FLOOR, F.lit("Elevated"))], F.lit("Low"))
    pct = F.concat(F.round(s * 100).cast("bigint").cast("string"), F.lit("%"))
    head = F.concat(level, F.lit(" lapse risk ("), pct, F.lit(")"))
    sentence = first_match(
        [
            (F.size("factors") == 0, F.concat(head, F.lit("."))),
            (F.size("factors") == 1, F.concat(head, F.lit(": driven by "), F.col("factors")[0], F.lit("."))),
        ],
        F.concat(
            head,
            F.lit(": "),
            F.col("factors")[0],
            F.lit(" is the largest factor, with "),
            F.array_join(F.slice("factors", 2, 2), "; "),
            F.lit("."),
        ),
    )
    return imputed_scored.withColumn("factors", factors).withColumn("risk_explanation", sentence)


# ---------------------------------------------------------------- drift
def _long(imputed: DataFrame, features: list[str]) -> DataFrame:
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    return imputed.selectExpr(f"stack({len(features)}, {stack}) AS (feature, v)")


def quantile_edges_exact(expected_long: DataFrame) -> DataFrame:
    """Per feature: distinct deciles (linear interpolation), 3-edge fallback, outer edges open."""
    found = exact_quantiles(expected_long)
    distinct = F.array_sort(F.array_distinct("q"))
    mid = F.when(F.col("low") == F.col("high"), F.col("low") + F.lit(1e-6)).otherwise((F.col("low") + F.col("high")) / 2)
    edges = F.when(F.size(distinct) < 3, F.array("low", mid, "high")).otherwise(distinct)
    return found.select("feature", edges.alias("edges"))


def _bin_shares(long: DataFrame, edges: DataFrame, label: str) -> DataFrame:
    inner = F.slice(F.col("edges"), 2, F.size(F.col("edges")) - 2)
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "bin", F.size(F.filter(inner, lambda e: e <= F.col("v")))
    )
    counts = binned.groupBy("feature", "bin").agg(F.count("*").alias("n"))
    totals = binned.groupBy("feature").agg(F.count("*").alias("total"))
    return counts.join(totals, "feature").select(
        "feature", "bin", (F.col("n") / F.col("total")).alias(label)
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame read several times, so its lineage runs once."""
    work_dir(df.sparkSession, "checkpoints")
    return df.checkpoint()


def psi_of(expected_long: DataFrame, actual_long: DataFrame) -> DataFrame:
    """Population Stability Index per feature between two long (feature, v) frames.

    Both inputs and the edges are read several times (edges, per-bin shares),
    so they are checkpointed once instead of replaying the feature lineage.
    """
    expected_long = _materialize(expected_long)
    actual_long = _materialize(actual_long)
    edges = _materialize(quantile_edges_exact(expected_long))
    bins = edges.select("feature", F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bin"))
    e = _bin_shares(expected_long, edges, "e")
    a = _bin_shares(actual_long, edges, "a")
    floor = F.lit(1e-6)
    joined = (
        bins.join(e, ["feature", "bin"], "left")
        .join(a, ["feature", "bin"], "left")
        .select(
            "feature",
            F.greatest(F.coalesce("e", F.lit(0.0)), floor).alias("e"),
            F.greatest(F.coalesce("a", F.lit(0.0)), floor).alias("a"),
        )
    )
    return joined.groupBy("feature").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi")
    )


def psi(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, baseline: dt.date = BASELINE_AS_OF) -> DataFrame:
    expected = _long(feature_impute(x, baseline), FEATURES)
    actual = _long(feature_impute(x, as_of), FEATURES)
    return psi_of(expected, actual)


def band_columns(df: DataFrame) -> DataFrame:
    p = F.col("psi")
    band = first_match([(p < 0.10, F.lit("stable")), (p < 0.25, F.lit("watch"))], F.lit("retrain"))
    return df.withColumn("band", band).withColumn("retrain", p >= 0.25)


def drift_report(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, baseline: dt.date = BASELINE_AS_OF) -> DataFrame:
    rows = psi(x, as_of, baseline)
    overall = rows.agg(F.lit("max").alias("feature"), F.max("psi").alias("psi"))
    return band_columns(rows.unionByName(overall))


def psi_quantile_edges(x: Extracts, baseline: dt.date = BASELINE_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles (rank error below n / accuracy); the end points are the exact min and max."""
    long = _long(feature_impute(x, baseline), FEATURES)
    qs = "array(" + ", ".join(f"{q / 10:.1f}" for q in range(1, 10)) + ")"
    agg = long.groupBy("feature").agg(
        F.min("v").alias("_min"),
        F.expr(f"percentile_approx(v, {qs}, {accuracy})").alias("_mid"),
        F.max("v").alias("_max"),
    )
    all_edges = F.concat(F.array("_min"), F.col("_mid"), F.array("_max"))
    return agg.select("feature", F.posexplode(all_edges).alias("i", "edge")).select(
        "feature", (F.col("i") * 10).cast("int").alias("q"), "edge"
    )


# ---------------------------------------------------------------- model
def training_rows(x: Extracts) -> DataFrame:
    """Features at every snapshot with the label of that snapshot; unlabelled rows left out."""
    dates = snapshot_dates()
    labels = lapse_label(x).withColumnRenamed("snapshot_on", "as_of").drop("next_job_on")
    rows = labels.join(apart(facts_by_person(x, dates), "location"), "employee_id")
    rows = rows.filter(F.map_contains_key("expiry", F.col("qualification_id")))
    q = x.qualification.select("qualification_id", "is_regulated")
    return impute(rows.join(q, "qualification_id").select("employee_id", "qualification_id", "as_of", "is_regulated", *feature_columns(dates), LABEL))


def model_pipeline(seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def fit_model(x: Extracts, seed: int = 42) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Stratified 75/25 split, boosted trees; returns the model and both splits.

    The labelled rows are written once to the session's shared folder, in columns, where
    they take little room; both splits are selections from them.  Each file is in order of
    its keys, so that sums over it, and with them equally good tree splits, do not vary between runs.
    """
    key = ["employee_id", "qualification_id", "as_of"]
    folder = work_dir(x.spark, f"training/lapse/{uuid.uuid4().hex}")
    training_rows(x).withColumn("label", F.col(LABEL).cast("double")).sortWithinPartitions(*key).write.parquet(folder)
    rows = x.spark.read.parquet(folder)
    train, test = stratified_split(rows, LABEL, key, 0.25, seed)
    return model_pipeline(seed).fit(train), train, test


def score(model: PipelineModel, imputed: DataFrame) -> DataFrame:
    scored = model.transform(imputed)
    return scored.withColumn("p", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                         "probability", "prediction")


def metrics_of(scored: DataFrame, label: str = LABEL, p: str = "p", partitions: int = 64) -> DataFrame:
    """AUC (ties count one half), precision, recall, F1 and confusion counts at 0.5.

    AUC comes from per-score class counts: each distinct score contributes its
    positives times the negatives strictly below it plus half the negatives
    tied with it.
    """
    y = F.col(label).cast("boolean")
    pos_pred = F.col(p) > 0.5
    conf = scored.agg(
        F.count_if(y & pos_pred).alias("tp"),
        F.count_if(~y & pos_pred).alias("fp"),
        F.count_if(~y & ~pos_pred).alias("tn"),
        F.count_if(y & ~pos_pred).alias("fn"),
    )
    per_score = scored.groupBy(p).agg(F.count_if(y).alias("npos"), F.count_if(~y).alias("nneg"))
    auc_parts = with_below(per_score, [p], "nneg", partitions)
    auc = auc_parts.agg(
        F.sum(F.col("npos") * (F.col("below") + F.col("nneg") / 2.0)).alias("_num"),
        F.sum("npos").alias("_p"),
        F.sum("nneg").alias("_n"),
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("roc_auc")
    )
    precision = F.col("tp") / F.nullif(F.col("tp") + F.col("fp"), F.lit(0))
    recall = F.col("tp") / F.nullif(F.col("tp") + F.col("fn"), F.lit(0))
    out = auc.crossJoin(conf).withColumn("precision", precision).withColumn("recall", recall)
    f1 = 2 * F.col("precision") * F.col("recall") / F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0))
    return out.withColumn("f1", f1).select(
        "roc_auc", "precision", "recall", "f1", "tn", "fp", "fn", "tp"
    )


def importances_of(model: PipelineModel) -> list[tuple[str, float]]:
    weights = model.stages[-1].featureImportances.toArray().tolist()
    return list(zip(FEATURES, weights, strict=True))


def model_version(seed: int) -> str:
    return f"gbt-d4-i20-s{seed}"
