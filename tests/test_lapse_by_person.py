"""Lapse features and labels are made without moving a row for each date."""

import datetime as dt
import re

from pyspark.sql import functions as F

from workwarrant.plans import lapse, lapse_jobs
from workwarrant.sources.extracts import Extracts


def test_training_rows_are_moved_by_person_only(spark, data_root):
    rows = lapse.training_rows(Extracts(spark, str(data_root / "sf0.001")))
    dealt = re.findall(r"Exchange hashpartitioning\((.*)", rows._jdf.queryExecution().executedPlan().toString())
    assert any("employee_id#" in keys for keys in dealt)
    assert not [keys for keys in dealt if "as_of#" in keys or "snapshot_on#" in keys]


def test_features_at_many_dates_equal_those_of_each_date(spark, data_root):
    x, dates = Extracts(spark, str(data_root / "sf0.001")), [dt.date(2024, 3, 1), dt.date(2025, 3, 31)]
    rows = lambda frame: sorted(map(str, frame.collect()))
    together = lapse.features_at(x, dates)
    for date in dates:
        assert rows(together.filter(together.as_of == date).drop("as_of")) == rows(lapse.lapse_features(x, date)) != []


def test_attribution_compares_scores_within_the_pairs_row(spark, data_root):
    x = Extracts(spark, str(data_root / "sf0.001"))
    model, train, _ = lapse_jobs.fitted(x)
    found = lapse_jobs.factor_attribution(x)
    dealt = re.findall(r"Exchange hashpartitioning\((.*)", found._jdf.queryExecution().executedPlan().toString())
    assert not [keys for keys in dealt if "employee_id#" in keys and "qualification_id#" in keys]
    rows = lapse.feature_impute(x)
    score = lambda frame: {(r.employee_id, r.qualification_id): r.p for r in lapse.score(model, frame).collect()}
    median = float(train.agg(F.expr("percentile(days_to_expiry, 0.5)")).first()[0])
    own, swapped = score(rows), score(rows.withColumn("days_to_expiry", F.lit(median)))
    parts = {(r.employee_id, r.qualification_id): f for r in found.collect() for f in r.top_factors if f.feature == "days_to_expiry"}
    assert parts
    for pair, factor in parts.items():
        assert abs(factor.contribution - (own[pair] - swapped[pair])) < 1e-9


def test_a_scoring_run_scores_pairs_once(spark, data_root, tmp_path):
    x = Extracts(spark, str(data_root / "sf0.001"))
    run = lapse_jobs.lapse_scoring_run(x, table=str(tmp_path / "risk"))
    assert "work_date#" not in run._jdf.queryExecution().toString()
    assert run.count() == lapse.lapse_features(x).count()
