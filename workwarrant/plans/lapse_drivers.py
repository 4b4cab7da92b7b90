"""What drives lapse risk, in parts that add up to the score.

A boosted tree model is a sum over leaves, and each leaf asks something of a few features only.
A leaf's share for each of them is exact and cheap: features that are not known yet count with
the part of the training rows that took the leaf's way.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.functions.columns import DEFAULT_AS_OF
from workwarrant.plans import lapse
from workwarrant.plans.lapse_jobs import fitted
from workwarrant.sources.extracts import Extracts


class Leaf(NamedTuple):
    """``value`` in log-odds; for each feature asked for, the range (above, up to) and the part of the rows that took the way."""

    value: float
    asks: dict[int, tuple[float, float, float]]


def leaves_of(model: PipelineModel) -> list[Leaf]:
    """All leaves of the model's trees."""
    trees, found = model.stages[-1], []

    def walk(node: JavaObject, weight: float, asks: dict[int, tuple[float, float, float]]) -> None:
        if node.subtreeDepth() == 0:
            found.append(Leaf(2 * weight * node.prediction(), asks))
            return
        feature, at = node.split().featureIndex(), node.split().threshold()
        above, up_to, part = asks.get(feature, (-np.inf, np.inf, 1.0))
        for child, ends in ((node.leftChild(), (above, min(at, up_to))), (node.rightChild(), (max(at, above), up_to))):
            share = child.impurityStats().count() / node.impurityStats().count()
            walk(child, weight, asks | {feature: (*ends, part * share)})

    for tree, weight in zip(trees.trees, trees.treeWeights):
        walk(tree._java_obj.rootNode(), weight, {})
    return found


def base_of(leaves: list[Leaf]) -> float:
    """The expected log-odds while no feature is known."""
    return float(sum(leaf.value * np.prod([part for *_, part in leaf.asks.values()]) for leaf in leaves))


def contributions(rows: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """Shapley value of each feature (column) for each of ``rows``."""
    out = np.zeros(rows.shape)
    for value, asks in leaves:
        meets = {f: ((rows[:, f] > above) & (rows[:, f] <= up_to)).astype(float) for f, (above, up_to, _) in asks.items()}
        for f in asks:
            others, mean = [g for g in asks if g != f], np.zeros(len(rows))
            for n in range(len(others) + 1):
                for known in combinations(others, n):
                    term = np.full(len(rows), 1 / (len(asks) * comb(len(others), n)))
                    for g in others:
                        term = term * (meets[g] if g in known else asks[g][2])
                    mean += term
            out[:, f] += value * (meets[f] - asks[f][2]) * mean
    return out


def lapse_drivers_by_site(x: Extracts, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Per location and feature: the mean contribution to the log-odds of lapse, beside the base and the mean log-odds.

    Base and contributions of a location add up to its mean log-odds.
    """
    model, _, _ = fitted(x, seed)
    leaves = leaves_of(model)

    @F.pandas_udf("array<double>")
    def parts(values: pd.Series) -> pd.Series:
        return pd.Series(list(contributions(np.stack(values), leaves)) if len(values) else [])

    people = x.people.select(F.col("id").alias("employee_id"), F.col("locationname").alias("location"))
    scored = lapse.score(model, lapse.feature_impute(x, as_of)).select("employee_id", F.log(F.col("p") / (1 - F.col("p"))).alias("log_odds"), parts(F.array(*lapse.FEATURES)).alias("parts"))
    names = F.array(*[F.lit(f) for f in lapse.FEATURES])
    each = scored.join(people, "employee_id").select("location", "log_odds", F.posexplode("parts").alias("i", "part"))
    return each.groupBy("location", names[F.col("i")].alias("feature")).agg(
        F.count("*").alias("pairs"), F.avg("part").alias("contribution"), F.lit(base_of(leaves)).alias("base"), F.avg("log_odds").alias("mean_log_odds")
    )
