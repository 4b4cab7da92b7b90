"""Contributions to a score against all orders in which features can become known, for a small model of made-up rows."""

from __future__ import annotations

import math
import random
from itertools import permutations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from workwarrant.plans import lapse, lapse_drivers


def expected(node, row, known):
    """Expected value of a tree while only some features are known."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    feature, left, right = node.split().featureIndex(), node.leftChild(), node.rightChild()
    if feature in known:
        return expected(left if row[feature] <= node.split().threshold() else right, row, known)
    return sum(expected(c, row, known) * c.impurityStats().count() for c in (left, right)) / node.impurityStats().count()


def test_parts_add_up_and_equal_the_mean_over_all_orders(spark):
    rng = random.Random(5)
    rows = [[rng.random() for _ in range(4)] for _ in range(400)]
    labelled = [(*r, float(r[0] * r[1] + 0.3 * r[2] > 0.4)) for r in rows]
    data = spark.createDataFrame(labelled, "a double, b double, c double, d double, label double")
    steps = [VectorAssembler(inputCols=list("abcd"), outputCol="features"), GBTClassifier(maxIter=4, maxDepth=3, seed=1)]
    model = Pipeline(stages=steps).fit(data)
    leaves, some = lapse_drivers.leaves_of(model), np.array(rows[:5])
    parts, base = lapse_drivers.contributions(some, leaves), lapse_drivers.base_of(leaves)
    scores = lapse.score(model, spark.createDataFrame(labelled[:5], data.schema)).select(F.log(F.col("p") / (1 - F.col("p")))).collect()
    assert np.allclose(base + parts.sum(axis=1), [s[0] for s in scores])
    trees = list(zip(model.stages[-1].trees, model.stages[-1].treeWeights))
    whole = lambda row, known: sum(2 * w * expected(t._java_obj.rootNode(), row, known) for t, w in trees)
    for row, got in zip(some[:2], parts):
        want = np.zeros(4)
        for order in permutations(range(4)):
            for i, f in enumerate(order):
                want[f] += (whole(row, order[: i + 1]) - whole(row, order[:i])) / math.factorial(4)
        assert np.allclose(got, want)
