"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from workwarrant.llm import byte_bpe as b

RANKS = b.read_ranks(b.rank_file())
OWN = b.ByteBpe(RANKS, keep=50)
PUBLIC = tiktoken.Encoding("own", pat_str=b.PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text("ab \n'stre", max_size=200)))
def test_same_ids_as_tiktoken(text):
    ids = OWN.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == PUBLIC.encode_ordinary(text)
    assert OWN.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 9_000, "x" * 999 + "é" * 999, "  lead", "trail  ", "one  two"])
def test_long_pieces_and_spaces(text):
    assert np.frombuffer(OWN.encode(text), "<u4").tolist() == PUBLIC.encode_ordinary(text)


def test_report_covers_null_and_empty_texts(documents):
    rows = {r.doc_id: r for r in b.round_trip_report(documents([(1, None), (2, ""), (3, "hello world")]), b.rank_file()).collect()}
    assert rows[1].n_tokens == rows[2].n_tokens == 0 and rows[3].n_tokens == 2
    assert rows[3].decoded_sha256 == hashlib.sha256(b"hello world").hexdigest()
