"""The whole corpus pipeline over small made-up documents, odd rows included."""

import random

import corpus_pipeline
import pytest

SECRET = "deadbeef0123456789abcdefdeadbeef01234567"


@pytest.fixture
def folder(spark, documents, tmp_path):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(12)) + "."
    junk = lambda: " ".join([word()] * 90) if rng.random() < 0.5 else " | ".join(word() for _ in range(90))
    rows = [(i, good() if i % 3 else junk(), f"site{i % 20}") for i in range(300)]
    rows[1] = (1, f"{rows[1][1]}\nlogin token={SECRET}", "site1")
    rows = [(i, f"{text}\nAll rights are with the makers of this page." if i % 3 else text, site) for i, text, site in rows]
    rows += [(400, rows[2][1], "site5"), (401, None, "site1"), (402, "", "site1"), (403, rows[4][1], None), (4, rows[4][1], "site4")]
    documents(rows).selectExpr("*", "1 as score", "'x' as line").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, plain, single, clean = kept
    right = sum((i in good) == (i % 3 > 0) for i in range(200, 300))
    assert right >= 95
    assert "All rights" in good[2] and [i for i, t in plain.items() if "All rights" in (t or "")] == [min(good)] and len(plain) >= len(good) - 2
    assert len({2, 400} & set(single)) == 1 and len({4, 403} & set(single)) == 1
    assert SECRET in single[1] and SECRET not in clean[1] and set(clean) == set(single)


def test_all_tokens_of_what_is_left_are_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and all(p.length > 0 and p.offset + p.length <= 2048 for p in pieces)
    whole = {p.doc_id: p.doc_tokens for p in pieces}
    assert {i: sum(p.length for p in pieces if p.doc_id == i) for i in whole} == whole
