"""Removal of word passages that an earlier document already has.

Stretches of text that repeat as a whole are told by their hashes, and so are single
windows where very many stretches share a core.  Where fewer stretches agree only in
part, those with the same core are made
into suffix automata whose states know the earliest document they occur in, and the
stretches are streamed through them: the matching statistics give, for each place,
the longest match so far, cut to the length that counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm import repeats
from workwarrant.llm.common import map_rows


class SuffixAutomaton:
    """All substrings of some word sequences, each with the smallest document it stands in."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.least = [-1], [0], [float("inf")]

    def _state(self, length: int, steps: dict[bytes, int], link: int, least: float) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.least.append(least)
        return len(self.next) - 1

    def add(self, words: list[bytes], document: int) -> None:
        """Add a sequence; documents must come in ascending order."""
        following, link, length, last = self.next, self.link, self.length, 0
        for word in words:
            known = following[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            state = self._state(length[last] + 1, {}, 0, document) if known is None else -1
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] != length[at] + 1:
                    copy = self._state(length[at] + 1, dict(following[target]), link[target], self.least[target])
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    link[target] = copy
                    target = copy
                if state < 0:
                    state = target
                else:
                    link[state] = target
            last = state

    def repeated(self, words: list[bytes], document: int, window: int) -> np.ndarray:
        """For each window of the sequence, whether a smaller document has it."""
        following, link, length, least = self.next, self.link, self.length, self.least
        found = np.zeros(max(0, len(words) - window + 1), bool)
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = min(matched, length[state])
                found[i - window + 1] = least[state] < document
        return found


#: Words, each followed by one space.
WORDS = repeats.Units(
    lambda text: np.frombuffer(b" ".join([*text.encode("utf-8", "replace").split(), b""]), np.uint8),
    lambda raw: np.concatenate([[0], np.flatnonzero(raw == 32) + 1]),
)


def _compare(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stream the stretches of each core through an automaton of those with smaller documents."""
    names, core, machine, size = ["core", "piece", "doc", "lo", "hi"], None, SuffixAutomaton(), 0
    for batch in batches:
        out = []
        for key, piece, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != core:
                core, machine, size = key, SuffixAutomaton(), 0
            words = text.split()
            if size:
                out += [(key, piece, doc, lo, hi) for lo, hi in repeats.ranges(machine.repeated(words, doc, window))]
            machine.add(words, doc)
            size += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 5, names)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``doc_id``, ``text`` (words left, joined by one space), ``n_words`` and ``n_removed`` of every row.

    A word goes if it lies in ``window`` consecutive words that also start in a document
    with a smaller id.  Null texts have no words; a null id counts as the smallest.
    Rows with the same id do not count against each other.
    """
    rows = repeats.keyed(docs, id_col, text_col)
    windows, earlier = repeats.Windows(window, min(8, window)), F.expr("doc > least")
    stretches = repeats.find_stretches(rows, windows, WORDS)
    pieces = repeats.pieces_to_compare(rows, stretches, windows, WORDS)
    ordered = pieces.where("not crowded").drop("crowded").repartition("core").sortWithinPartitions("core", "doc", "piece")
    compared = ordered.mapInArrow(lambda b: _compare(b, window), "core long, piece long, doc long, lo long, hi long")
    crowded = repeats.compare_crowded(pieces, windows, WORDS, earlier)
    spans = repeats.by_document(stretches, earlier, compared.union(crowded))

    def make():
        def apply(doc, text, spans):
            words = text.encode("utf-8", "replace").split()
            gone = repeats.covered(len(words), spans, window)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if spans else words
            return doc, b" ".join(kept).decode(), len(words), len(words) - len(kept)

        return apply

    schema = pa.schema([("doc", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    joined = rows.join(spans, ["doc", "row"], "left").select("doc", "text", "spans")
    return map_rows(joined, make, schema, "doc long, text string, n_words long, n_removed long").select(repeats.unkeyed(), "text", "n_words", "n_removed")
