"""SimHash groups against a brute-force version."""

import random

import numpy as np
import pytest
import xxhash

from workwarrant.llm import simhash as s


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=4):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for w in values:
            if (v ^ w).bit_count() <= distance:
                root[find(v)] = find(w)
    return {v: find(v) for v in values}


def test_groups_equal_brute_force(documents):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "É A b C d"), (4, "one\ttwo")]
    for base in range(12):
        words = [f"w{rng.randrange(999)}" for _ in range(150)]
        for copy in range(rng.choice([1, 2, 9])):
            words[rng.randrange(150)] = "edit"
            rows.append((len(rows), " ".join(words)))
    rows.append(rows[-1])
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group, first = plain_groups(list(set(prints.values()))), {}
    for i, v in prints.items():
        first[group[v]] = min(i, first.get(group[v], i))
    got = s.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == sorted((i, prints[i], first[group[prints[i]]]) for i, _ in rows)


@pytest.mark.parametrize("largest", [20_000, 30])
def test_dense_groups_and_rings_lose_no_connection(spark, largest):
    rng = np.random.default_rng(5)
    values = set(rng.integers(-(2**63), 2**63, 300).tolist())
    dense = int(rng.integers(-(2**63), 2**63))
    for _ in range(300):
        dense ^= 1 << int(rng.integers(0, 62))
        values.add(dense)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = s.components(s.near_links(frame, largest=largest)).collect()
    got = {v: v for v in values} | {r.node: r.root for r in links}
    want = plain_groups([v % (1 << 64) for v in values])
    assert len(set(got.values())) == len(set(want.values()))
    assert len({(got[v], want[v % (1 << 64)]) for v in values}) == len(set(want.values()))


def test_block_choices_cover_every_near_pair():
    rng = random.Random(1)
    for count in (10, 10**7, 10**10):
        masks = s.block_choices(4, count)
        for _ in range(200):
            x = rng.getrandbits(64)
            y = x
            for b in rng.sample(range(64), 4):
                y ^= 1 << b
            assert any((x ^ y) & m % (1 << 64) == 0 for m in masks)


def test_one_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(60))
    kept = s.keep_one_each(documents([(5, text), (3, text), (3, text), (8, "some other words stand here"), (None, "no id at all")]))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 8]
