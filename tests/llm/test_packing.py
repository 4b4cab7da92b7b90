"""Packing: every id in one piece, windows without gaps, the mixture held."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from workwarrant.llm import packing as p

PUBLIC = Tokenizer.from_file(p.token_file())
PUBLIC.encode_special_tokens = True


def ids_of(text):
    return [*PUBLIC.encode(text or "", add_special_tokens=False).ids, 1]


def test_word_by_word_equals_whole_text():
    own = p.WordTokenizer(p.token_file(), keep=20)
    for text in ["", " ", "It's a Test.", "don't\x00stop \x00 now", "É́ ΣΑΣ İx y z\x1cq", "<|endoftext|> a", "1234 a\tb\r\nc" * 50, "Odd marks?. x_, y\x1c, z\xa0, 3.5, 7. , . .. ,, end.", "Plain, short. Σας, ÉCOLE. It's, 7, , so.", "Größe, größe. naïve nai\u0308ve ÅNGSTRÖM 日本語, дом. ǅ ﬁn ª"]:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == ids_of(text)[:-1], text


def test_pieces_cover_all_ids_once_and_windows_have_no_gaps(documents):
    rows = [(i, f"word{i} " * (i % 97 * 7), f"site{i % 3 * (i % 5 > 0)}") for i in range(400)] + [(1000, None), (1001, ""), (1002, "long text " * 9000)]
    pieces = p.pack(p.tokenize(documents(rows), p.token_file()), window=256, group_tokens=20_000).collect()
    texts, by_doc, by_window = {r[0]: r[1] for r in rows}, defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids, at = ids_of(texts[doc_id]), 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for own in by_window.values():
        ends = np.cumsum([r.length for r in sorted(own, key=lambda r: r.offset)])
        assert [0, *ends[:-1]] == sorted(r.offset for r in own) and ends[-1] <= 256
    total = sum(r.length for r in pieces)
    assert len(by_window) <= total / 256 + -(-total // 20_000) + 1 and set(by_window) == set(range(len(by_window)))


def test_windows_hold_the_target_mixture():
    queues = {"a": [(i, 50) for i in range(4000)], "b": [(i, 700) for i in range(4000, 4100)]}
    pieces = p.fill_windows(queues, {"a": 0.75, "b": 0.25}, {"b": 100.0}, 2048, 128)
    served = defaultdict(int)
    for document, _, length, window, _ in pieces:
        served[document < 4000] += length
        if 5 < window < 90 and document < 4000:
            assert abs(served[True] - 0.75 * (served[True] + served[False])) < 2048


def test_empty_table(documents):
    assert p.pack(p.tokenize(documents([]), p.token_file())).count() == 0
