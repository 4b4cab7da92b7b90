"""Removal of repeated passages and byte strings against brute force."""

import random
from collections import defaultdict

import pytest

from workwarrant.llm import passages, repeats, suffix_runs


def plain_passages(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)


def plain_bytes(rows, length):
    raws, count = [(i, (t or "").encode()) for i, t in rows], defaultdict(int)
    for _, raw in raws:
        for k in range(len(raw) - length + 1):
            count[raw[k : k + length]] += 1
    for i, raw in raws:
        gone = set()
        for k in range(len(raw) - length + 1):
            if count[raw[k : k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(k - 1 not in gone for k in gone)
        yield i, bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone), spans


@pytest.fixture
def rows():
    rng = random.Random(6)
    words = lambda n: [rng.choice("ab cd éf gh ij kl mn op".split()) + str(rng.randrange(30)) for _ in range(n)]
    shared, out = [words(rng.randrange(8, 60)) for _ in range(12)], [(0, None), (1, ""), (2, "x " * 90), (3, "y x " * 50), (4, "x\tx " * 40)]
    for i in range(5, 80):
        text = []
        for _ in range(rng.randrange(1, 6)):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else words(rng.randrange(1, 40))
            at = rng.randrange(len(part))
            text += words(2) + (part[at:] if rng.random() < 0.5 else part)
        out.append((i, " ".join(text)))
    return [*out, (80, out[20][1]), (81, out[20][1]), (20, out[20][1]), (20, "another text with the same id"), (200, out[7][1].replace(" ", "\n "))]


@pytest.mark.parametrize("window", [10, 23])
def test_passages_equal_brute_force(documents, rows, window):
    got = passages.drop_repeated_passages(documents(rows), window=window).collect()
    assert sorted(map(tuple, got)) == sorted(plain_passages(rows, window))


@pytest.mark.parametrize("length", [60, 131])
def test_bytes_equal_brute_force(documents, rows, length):
    got = suffix_runs.drop_repeated_bytes(documents(rows), length=length).collect()
    assert sorted((r.doc_id, bytes(r.kept), *r[2:]) for r in got) == sorted(plain_bytes(rows, length))


@pytest.fixture(scope="module")
def common_passage():
    """One passage in 1,300 texts, each time between other words."""
    rng = random.Random(9)
    word = lambda: f"{rng.randrange(60)}x"
    passage = [word() for _ in range(30)]
    return [(i, " ".join([*(word() for _ in range(12)), *passage, *(word() for _ in range(12))])) for i in range(1300)]


def test_a_common_passage_is_found_without_gathering_all_its_texts(documents, common_passage):
    docs = documents(common_passage)
    rows = repeats.keyed(docs, "doc_id", "text")
    for windows, units in ((repeats.Windows(20, 8), passages.WORDS), (repeats.Windows(60, 24), suffix_runs.BYTES)):
        pieces = repeats.pieces_to_compare(rows, repeats.find_stretches(rows, windows, units), windows, units)
        together = pieces.where("not crowded").groupBy("core").count().agg({"count": "max"}).first()[0]
        assert (together or 0) <= repeats.CROWD
    got = passages.drop_repeated_passages(docs, window=20).collect()
    assert sorted(map(tuple, got)) == sorted(plain_passages(common_passage, 20))
    got = suffix_runs.drop_repeated_bytes(docs, length=60).collect()
    assert sorted((r.doc_id, bytes(r.kept), *r[2:]) for r in got) == sorted(plain_bytes(common_passage, 60))


def test_merge_gives_the_sorted_order_and_what_neighbours_share():
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(12, 60))) for _ in range(7)]
    runs = [(t, *(x.tolist() for x in suffix_runs.sorted_run(t, 12))) for t in texts]
    merged = [(texts[r][p : p + 12], s) for r, p, s in suffix_runs.merge_runs(runs, 12)]
    assert [m[0] for m in merged] == sorted(t[i : i + 12] for t in texts for i in range(len(t) - 11))
    assert [s for _, s in merged[1:]] == [suffix_runs.shared_prefix(a[0], b[0]) for a, b in zip(merged, merged[1:])]


def test_empty_table(documents):
    assert passages.drop_repeated_passages(documents([])).count() == 0
    assert suffix_runs.drop_repeated_bytes(documents([])).count() == 0
