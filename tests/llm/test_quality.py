"""The quality model: its gradients, and held-out accuracy on made-up documents."""

import random

import numpy as np

from workwarrant.llm import quality as q


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, q.WIDTH)).astype(np.float32) for n in (1, 4, 2)]
    labels = np.array([0.0, 1.0, 1.0])
    model = q.fit_attention(bags, labels, epochs=0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    grads = model.step(np.concatenate(bags), np.array([1, 4, 2]), labels)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.score(bags), 1 - s)))
    for name in ("encode", "attend", "gate", "pick", "out", "bias"):
        at = (0,) * model.weights[name].ndim
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        down = loss()
        model.weights[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - grads[name][at]) < 1e-6


def test_held_out_accuracy_and_odd_texts(spark, documents):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(12)) + "."
    bad = lambda: " ".join([word()] * 90) if rng.random() < 0.5 else " | ".join(word() for _ in range(90))
    rows = [(i, good() if i % 3 else bad()) for i in range(300)]
    docs = documents([*rows, (900, None), (901, ""), (902, "x")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1), (7777, 0)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in q.score_quality(docs, q.train_quality(docs, labels)).collect()}
    assert len(scored) == 303 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]) >= 0.95


def test_no_labels_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in q.score_quality(documents([(1, "a")]), q.train_quality(documents([(1, "a")]), none)).collect()] == [0.5]
    assert q.score_quality(documents([]), q.train_quality(documents([]), none)).count() == 0
