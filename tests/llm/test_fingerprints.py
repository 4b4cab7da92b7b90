"""Paragraph fingerprints against plain set arithmetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from workwarrant.llm import fingerprints as f


def plain_parts(text):
    return {p for p in re.split(f.PART_END, text) if p}


def plain_likeness(a, b):
    a, b = plain_parts(a), plain_parts(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_and_edits_equal_plain_version(documents):
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choices("alpha beta gamma delta eps".split(), k=4)) + str(rng.randrange(400)) + "."
    rows = [(3 * i, " ".join(sentence() for _ in range(rng.choice([0, 1, 3, 20, 90])))) for i in range(80)]
    rows += [(500, None), (501, "é" * 9), (10_000, "Line one\nLine two\n" * 40), (10_001, " ".join(sentence() for _ in range(3000)))]
    texts = [t or "" for _, t in rows]
    got = {r.doc_id: r for r in f.edited_versions(documents(rows)).collect()}
    assert len(got) == len(rows)
    for (i, _), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i].near_edited - plain_likeness(text, edited)) < 1e-12
        assert abs(got[i].near_next - plain_likeness(text, after)) < 1e-12
        assert text != edited or got[i].fingerprint == got[i].edited_fingerprint


def test_next_document_across_ranges(documents):
    rows = [(i * i, f"text {i}") for i in range(50)]
    found = {r.doc_id: r.next_text for r in f.with_next(documents(rows), rows_each=3).collect()}
    assert found == {i * i: f"text {(i + 1) % 50}" for i in range(50)}


def test_one_far_id_leaves_even_ranges(documents):
    rows = [(i, f"text {i}") for i in range(60)] + [(10**17, "far")]
    found = f.with_next(documents(rows), rows_each=10)
    assert found.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20
    assert {r.doc_id: r.next_text for r in found.collect()} == {i: t for (i, _), (_, t) in zip(rows, rows[1:] + rows[:1])}


def test_single_document_repeated_rows_and_empty_table(documents):
    assert [r.near_next for r in f.edited_versions(documents([(7, "Only one. Here")])).collect()] == [1.0]
    assert f.edited_versions(documents([(7, "a"), (7, "a"), (None, "b")])).count() == 3
    assert f.edited_versions(documents([])).count() == 0


def test_versions_of_unequal_size(spark):
    pairs = spark.range(40).select("id", F.sequence(F.lit(1), F.lit(500)).cast("array<long>").alias("left"), F.expr("sequence(id, 500)").cast("array<long>").alias("right"))
    got = {r.id: r.likeness for r in f.compare_versions(pairs, "id").collect()}
    assert got[1] == 1.0 and abs(got[31] - 470 / 500) < 1e-12


def test_differing_digests_come_from_the_two_fingerprints(spark):
    """The tables of a long and of a short text are subtracted and give back every digest that only one has."""
    pairs = spark.createDataFrame([(1, list(range(900)), list(range(5, 903))), (2, list(range(300)), [1, 2]), (3, [], [7]), (4, [], [])], "id int, left array<long>, right array<long>")
    got = {r.id: (sorted(r.only_left), sorted(r.only_right)) for r in f.compare_versions(pairs, "id").collect()}
    assert got == {1: (list(range(5)), [900, 901, 902]), 2: ([0, *range(3, 300)], []), 3: ([], [7]), 4: ([], [])}


def test_fingerprints_as_text_can_be_subtracted(documents):
    """What is returned holds all that is needed to find a changed sentence."""
    same = [f"Sentence {i}." for i in range(12)]
    rows = [(1, " ".join(["Old one.", *same])), (2, " ".join(["New one.", *same]))]
    tables = {}
    for r in f.edited_versions(documents(rows)).collect():
        cells = [c.split(":") for c in r.fingerprint.split(",")]
        tables[r.doc_id] = {int(i): (int(n), int(k, 16), int(c, 16)) for i, n, k, c in cells}
    left, right = tables[1], tables[2]
    none = (0, 0, 0)
    rest = {i for i in left | right if left.get(i, none) != right.get(i, none)}
    assert 3 <= len(rest) <= 6
