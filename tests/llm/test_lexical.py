"""Ranked search against a plain computation over small made-up texts."""

import math
import random
import re

from workwarrant.llm import lexical as x

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, count):
    held = [(i, terms(t)) for i, t in docs]
    total, size = sum(len(t) > 0 for _, t in held), sum(len(t) for _, t in held)
    found = []
    for item, text in items:
        scores = {}
        for word in set(terms(text)):
            df = sum(word in t for _, t in held)
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
            for doc, t in held:
                if tf := t.count(word):
                    m = 10 + 90 * len(t) * total // size
                    scores[doc] = scores.get(doc, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:count]
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(found)


def test_same_as_plain_ranking(spark):
    random.seed(4)
    words = ["The", "the", "çA", "Ça", "x1", "b", "c", "d e", "ßS", "rare", "İ", "f"]
    text = lambda n: "".join(random.choice(words) + random.choice(" ,\n_") for _ in range(n))
    docs = [(i, text(random.randint(0, 30))) for i in range(150)] + [(500, None), (501, ""), (502, "rare " * 3000), (503, "rare"), (504, "rare")]
    items = [(i, text(4)) for i in range(20)] + [(20, None), (21, "zzz"), (22, "RARE rare")]
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"owners": 1}, {"bundle": 3, "shard_docs": 7, "most_terms": 30}):
        got = x.rank_documents(documents, benchmark, **options).collect()
        assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in got) == plain(docs, items, 10)


def test_repeated_ids_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (1, "a", 0), (2, "c", 0), (3, "d", 0), (None, "a", 0)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(7, "a"), (7, "c"), (None, "a")], "item_id long, text string")
    got = x.rank_documents(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got) == [(7, 1, 2), (7, 2, 1)]
    assert x.rank_documents(docs.limit(0), items).collect() == [] and x.rank_documents(docs, items.limit(0)).collect() == []
