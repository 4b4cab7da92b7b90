"""Byte-level BPE encoding with a hierarchical-bitmap rank queue, and decoding.

Each pre-token is a linked list of symbols.  Every adjacent pair that forms a
known token lies in the bucket of that token's rank; a bitmap with summary
levels marks the ranks whose buckets hold anything, so the next merge is found by
a few find-first-set steps, however long the pre-token.  Merging a pair only
adds entries; an entry whose pair has changed meanwhile is skipped when it comes
up.  Work per merge is constant but for a heap within a bucket, which keeps equal
ranks in order of position.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import map_rows

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space next to white space, at the start or at the end.
ADJOINING = re.compile(r"^\s|\s\s|\s$")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions by merge rank; the smallest rank first, then the smallest position.

    Two bitmap levels: a word of 256 bits for as many ranks, and one bit above for
    each word that isn't zero.
    """

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.words[rank >> 8] |= BIT[rank & 255]
            self.top |= 1 << (rank >> 8)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """The next entry; only while ``top`` isn't zero."""
        top = self.top
        at = (top & -top).bit_length() - 1
        word = self.words[at]
        low = word & -word
        rank = (at << 8) + low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[at] = word ^ low
        if word == low:
            self.top = top & (top - 1)
        return rank, bucket[0]


BIT = [1 << i for i in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank table.

    It keeps the ids of up to ``keep`` pre-tokens, and of as many words with the
    punctuation around them, so that repeated words are merged once.
    """

    def __init__(self, ranks: dict[bytes, int], keep: int = 1_200_000) -> None:
        import regex

        self.ranks, self.keep = ranks, keep
        self.find = regex.compile(PATTERN).findall
        self.queue = RankQueue(max(ranks.values(), default=0))
        self.tokens = [b""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        symbols: list[bytes | None] = [piece[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = self.queue
        push, pop = queue.push, queue.pop
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                push(rank, i)
        while queue.top:
            rank, i = pop()
            left, j = symbols[i], after[i]
            if left is None or j >= n:
                continue
            joined = left + symbols[j]
            if rank_of(joined) != rank:
                continue
            symbols[i], symbols[j] = joined, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(joined + symbols[k])
                if rank is not None:
                    push(rank, i)
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] + joined)
                if rank is not None:
                    push(rank, h)
        return [self.ranks[s] for s in symbols if s is not None]

    def split_and_merge(self, text: str) -> bytes:
        """Ids of a text by the split pattern, one pre-token after the other."""
        pieces, out = self.pieces, []
        for piece in self.find(text):
            ids = pieces.get(piece)
            if ids is None:
                ids = array("I", self.merge(piece.encode("utf-8", "replace"))).tobytes()
                if len(piece) <= 64:
                    if len(pieces) >= self.keep:
                        pieces.clear()
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        A lone space between two other characters always opens a pre-token, so a
        text without adjoining white space is the sum of its words.
        """
        if ADJOINING.search(text):
            return self.split_and_merge(text)
        first, *rest = text.split(" ")
        words = self.words
        out = [self.split_and_merge(first), *map(words.get, rest)]
        if None in out:
            for i, ids in enumerate(out):
                if ids is None:
                    word = rest[i - 1]
                    out[i] = ids = self.split_and_merge(" " + word)
                    if len(word) <= 64:
                        if len(words) >= self.keep // 2:
                            words.clear()
                        words[word] = ids
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@cache
def encoder(ranks_path: str) -> ByteBpe:
    """The encoder of a rank file, kept as long as the Python process."""
    return ByteBpe(read_ranks(ranks_path))


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's token ids, as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Repeated rows each give their own row.
    """

    def make():
        bpe = encoder(ranks_path)
        return lambda doc_id, text: (doc_id, bpe.encode(text or ""))

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return map_rows(rows, make, pa.schema([("doc_id", pa.int64()), ("ids", pa.large_binary())]), "doc_id long, ids binary")


def round_trip_report(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of tokens, digest of its ids, and digest of the bytes decoded from them."""

    def make():
        bpe = encoder(ranks_path)

        def apply(doc_id, text):
            ids = bpe.encode(text or "")
            return doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return apply

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return map_rows(rows, make, schema, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_file(folder: str | None = None) -> str:
    """The 50,256-token rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
