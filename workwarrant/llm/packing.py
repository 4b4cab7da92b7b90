"""Packing of tokenised documents into training windows with a controlled mixture of sources.

Documents are dealt evenly over packing groups.  In each group the sources form
queues, and every window of ``window`` tokens is filled by deficit round-robin:
each source earns its target share of the window, the source with the largest
credit is served first, and what it is owed or has overdrawn is carried to the
next window.  Credits also carry from group to group: what the groups before
have served is known from their token counts, so a group starts with the credits
that it would have after them, without waiting for them.  Sources that run dry leave
their room to the others, so every window but the last of a group is full.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import cache
from unicodedata import normalize
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workwarrant.llm.common import cut, map_rows
from workwarrant.session import work_dir

#: How byte-level vocabularies write bytes that are no visible Latin-1 characters: as those from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: A full stop or comma that ends a run of marks, and so is part of a longer token.
MARKS = re.compile(r"(?:[^\w ]|_)[.,] ")
PIECES = pa.schema([*((c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")), ("source", pa.string())])


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space.

    No token of such a tokenizer spans white space, so a text's ids are those of its
    words one after the other.  Up to ``keep`` words are remembered; new ones are encoded
    together, with a separator that never stands inside them.
    """

    SEPARATOR = "\x00"

    def __init__(self, path: str, keep: int = 1_200_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.keep = keep
        mark = self._ids(f"a {self.SEPARATOR} a")
        self.mark = int(mark[1]) if len(mark) == 3 else None

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def learn(self, words: list[str]) -> None:
        """Encode words not met before; those of letters alone by the model, without the steps that split a text."""
        split = self.tokenizer.model.tokenize
        for word in words:
            if word.isalpha() and "Σ" not in word:
                low = word.lower()
                letters = low if low.isascii() else normalize("NFC", low).encode().decode("latin-1").translate(BYTE_LETTERS)
                self.words[word] = array("H", [token.id for token in split(letters)]).tobytes()
        self._encode([w for w in words if w not in self.words])

    def _encode(self, words: list[str]) -> None:
        plain = [w for w in words if self.SEPARATOR not in w] if self.mark is not None else []
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = self._ids(f" {self.SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) != len(part) - 1:
                self.words.update((w, self._ids(w).tobytes()) for w in part)
                continue
            starts, stops, raw = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], ids.tobytes()
            self.words.update((w, raw[2 * i : 2 * j]) for w, i, j in zip(part, starts, stops))
        self.words.update((w, self._ids(w).tobytes()) for w in words if w not in self.words)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 16-bit integers.

        Case makes no difference to the ids, and a full stop or comma that follows a letter or
        digit is a token of its own, so both are parted from the words, which then repeat more often.
        """
        text = text.lower() if text.isascii() else text
        for space in "\t\n\r":
            text = text.replace(space, " ")
        if not MARKS.search(text):
            text = text.replace(". ", " . ").replace(", ", " , ")
        words = text.split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            if len(self.words) > self.keep:
                self.words.clear()
            self.learn(list({w for w in words if w not in self.words}))
            ids = list(map(self.words.__getitem__, words))
        return b"".join(ids)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept as long as the Python process."""
    return WordTokenizer(path)


def token_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` (16-bit) of every whole text, ``end_id`` last."""
    end = np.array([end_id], np.uint16).tobytes()

    def make():
        tokenizer = word_tokenizer(tokenizer_path)

        def apply(doc_id, source, text):
            ids = tokenizer.encode(text or "") + end
            return doc_id, source or "", len(ids) // 2, ids

        return apply

    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    rows = docs.select(F.col(id_col).cast("long"), F.col(source_col).cast("string"), F.col(text_col).cast("string"))
    return map_rows(rows, make, schema, "doc_id long, source string, n_tokens long, ids binary")


def fill_windows(queues: dict[str, list[tuple[int, int]]], share: dict[str, float], credit: dict[str, float], window: int, least: int) -> list[tuple[int, int, int, int, int]]:
    """Deficit round-robin over source queues of (document, tokens).

    Returns pieces (document, start, length, window, offset).  A source is served
    once its credit reaches ``least`` tokens, so that documents are not cut into crumbs;
    room that no source has earned goes to the one closest to it.
    """
    names = sorted(queues)
    credit = {s: credit.get(s, 0.0) for s in names}
    at, begun = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    pieces, number, active = [], 0, [s for s in names if queues[s]]
    while active:
        total = sum(share[s] for s in active) or 1.0
        for s in active:
            credit[s] += window * (share[s] / total if total else 1 / len(active))
        room = window
        while room and active:
            s = max(active, key=credit.__getitem__)
            grant = room if credit[s] < least else min(room, int(credit[s]))
            grant = room if room - grant < least else grant
            while grant and at[s] < len(queues[s]):
                document, tokens = queues[s][at[s]]
                take = min(grant, tokens - begun[s])
                pieces.append((document, begun[s], take, number, window - room))
                begun[s] += take
                grant, room, credit[s] = grant - take, room - take, credit[s] - take
                if begun[s] == tokens:
                    at[s], begun[s] = at[s] + 1, 0
            if at[s] == len(queues[s]):
                active.remove(s)
        number += 1
    return pieces


def pack(tokens: DataFrame, window: int = 2048, shares: dict[str, float] | None = None, least: int = 128, group_tokens: int = 1 << 20) -> DataFrame:
    """Cut tokenised documents into pieces and lay them into windows.

    ``shares`` gives the target proportion of each source; by default, and for sources
    it leaves out, that is the source's own part of all tokens.  One row per piece:
    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` and ``source``.  Every id lies in
    exactly one piece; repeated rows are packed as often as they occur.  An empty table
    gives no pieces.
    """
    place = work_dir(tokens.sparkSession, f"tokens-{uuid4().hex}")
    tokens.withColumn("spread", F.xxhash64("doc_id", F.crc32("ids"))).write.parquet(place)
    tokens = tokens.sparkSession.read.parquet(place)
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    groups = max(1, -(-total // group_tokens))
    dealt = tokens.withColumn("part", F.pmod("spread", F.lit(groups)).cast("long")).drop("spread")
    served = cut(dealt.groupBy("part", "source").agg(F.sum("n_tokens").alias("n")))
    own = served.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("own"))
    given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("source")] if shares else F.lit(None)
    before = tokens_before(served.groupBy("part").agg(F.sum("n").alias("n")), window)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = served.withColumn("served", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(own, "source").join(before, "part")
    plan = plan.withColumn("share", F.coalesce(given.cast("double"), F.col("own")))
    plan = plan.select(F.col("part").alias("group"), F.col("source").alias("queue"), "share", (F.col("share") * F.col("before") - F.col("served")).alias("credit"), "first")

    def fill(rows: pa.Table, targets: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        targets = targets.to_pylist()
        queues: dict[str, list[tuple[int, int]]] = {t["queue"]: [] for t in targets}
        doc_ids, sources, sizes, ids = (rows[c].to_pylist() for c in ("doc_id", "source", "n_tokens", "ids"))
        for i, source in enumerate(sources):
            queues[source].append((i, sizes[i]))
        pieces = fill_windows(queues, {t["queue"]: t["share"] for t in targets}, {t["queue"]: t["credit"] for t in targets}, window, least)
        first = targets[0]["first"] if targets else 0
        digest = lambda i, start, length: zlib.crc32(np.frombuffer(ids[i], "<u2", length, 2 * start).astype("<u4").tobytes())
        out = [(doc_ids[i], start, length, digest(i, start, length), sizes[i], first + number, offset, sources[i]) for i, start, length, number, offset in pieces]
        return pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES) if out else PIECES.empty_table()

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
    return dealt.groupBy("part").cogroup(plan.groupBy("group")).applyInArrow(fill, columns)


def tokens_before(parts: DataFrame, window: int, block: int = 1000) -> DataFrame:
    """For each packing group: ``before``, the tokens in earlier groups, and ``first``, its first window's number.

    Sums run within blocks of groups, and then over the few block totals.
    """
    sized = parts.withColumn("block", F.floor(F.col("part") / block)).withColumn("windows", F.ceil(F.col("n") / window))
    to_here = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inside, across = to_here(Window.partitionBy("block").orderBy("part")), to_here(Window.orderBy("block"))
    sums = lambda w, a, b: [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(x) for c, x in (("n", a), ("windows", b))]
    blocks = sized.groupBy("block").agg(F.sum("n").alias("n"), F.sum("windows").alias("windows")).select("block", *sums(across, "n_blocks", "w_blocks"))
    rows = sized.select("part", "block", *sums(inside, "n_parts", "w_parts")).join(blocks, "block")
    return rows.select("part", (F.col("n_blocks") + F.col("n_parts")).alias("before"), (F.col("w_blocks") + F.col("w_parts")).cast("long").alias("first"))
