"""Secrets in text: fixed patterns, and formats learned from the credentials they find.

The patterns find assignments (``password=...``), access keys and long
hexadecimal runs.  Their values are labelled credentials; ordinary words of the
same corpus are the contrast.  From a bounded sample of each, a probabilistic
automaton is inferred: strings form a prefix tree over character classes, and
states whose outgoing frequencies agree within a Hoeffding bound are merged.
Every other token that is at least as long as the shortest of those credentials is
then scored by both automata, and is reported as ``format`` when the credential
automaton explains it better.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import cut, map_rows

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("pass", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "format")

#: Character classes: hexadecimal letters, other small letters, capitals, digits, anything else.
CLASSES: dict[str, str] = {**dict.fromkeys("abcdef", "h"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "l"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "U"), **dict.fromkeys("0123456789", "d")}
#: The class of every character that a token can have; all else is left as it is.
CLASS_OF = str.maketrans(CLASSES | dict.fromkeys("+/_=-", "s"))

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("value", pa.string())])
SPANS = "array<struct<kind:string,start:long,stop:long,value:string>>"


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Spans (kind, start, stop, credential) of the fixed patterns, in order of start, then kind."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Automaton:
    """A deterministic automaton with a probability for each next class and for the end."""

    END = "$"

    def __init__(self, strings: Iterable[str], alpha: float = 0.05) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for s in strings:
            state = 0
            for c in s:
                c = CLASSES.get(c, "s")
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][self.END] = self.count[state].get(self.END, 0) + 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _similar(self, a: int, b: int) -> bool:
        """Whether the two states, and all that follow them both, have frequencies within the bound."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            room = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > room for c in {*self.count[a], *self.count[b]}):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree at ``tree`` to the automaton from ``into`` on."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for c, n in self.count[tree].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, child in self.next[tree].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def _merge_states(self) -> None:
        kept, edge = [0], [(0, c) for c in sorted(self.next[0])]
        while edge:
            source, c = edge.pop(0)
            state = self.next[source][c]
            if state in kept:
                continue
            twin = next((k for k in kept if self._similar(k, state)), None)
            if twin is None:
                kept.append(state)
                edge += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[source][c] = twin
                self._fold(twin, state)
                edge += [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in kept and (k, x) not in edge]

    def likelihood(self, classes: str) -> float:
        """Mean natural-log probability per character of a string of classes, the end included; unseen steps are smoothed."""
        state, total = 0, 0.0
        for c in [*classes, self.END]:
            counts = self.count[state] if state is not None else {}
            total += math.log((counts.get(c, 0) + 0.05) / (sum(counts.values()) + 0.3))
            state = self.next[state].get(c) if state is not None else None
        return total / (len(classes) + 1)


class Formats:
    """What credentials and ordinary words look like; tells the one from the other."""

    def __init__(self, secrets: list[str], words: list[str], margin: float = 0.2) -> None:
        self.secret, self.word, self.margin = Automaton(secrets), Automaton(words), margin
        self.token = re.compile(f"[A-Za-z0-9+/_=-]{{{min(map(len, secrets))},}}")
        self.known: dict[str, bool] = {}

    def is_secret(self, token: str) -> bool:
        """Whether the mean log-likelihood as a credential exceeds that as a word by the margin."""
        classes = token.translate(CLASS_OF)
        found = self.known.get(classes)
        if found is None:
            found = self.secret.likelihood(classes) - self.word.likelihood(classes) > self.margin
            if len(self.known) < 100_000:
                self.known[classes] = found
        return found

    def added(self, text: str, base: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
        """Spans of all other tokens that look like credentials and that no fixed pattern touches."""
        found, k, reach = [], 0, 0
        for m in self.token.finditer(text):
            while k < len(base) and base[k][1] < m.end():
                reach, k = max(reach, base[k][2]), k + 1
            if reach <= m.start() and self.is_secret(m[0]):
                found.append(("format", m.start(), m.end(), m[0]))
        return found


def middle_word(text: str) -> str | None:
    """One ordinary word, from the middle of a text."""
    middle = len(text) // 2
    word = text[middle : middle + 200].split()[1:2]
    return word[0] if word else None


def infer_formats(docs: DataFrame, text_col: str = "text", examples: int = 4000, longest: int = 200) -> Formats | None:
    """Formats of the credentials that the fixed patterns find in all ``docs``, against one word from each text.

    The automata learn from at most ``examples`` distinct strings each, those with the smallest hashes, so the order
    of rows doesn't matter; strings over ``longest`` characters are scored, but not learned from.  Without any
    labelled credential there is nothing to learn.
    """

    def make():
        def apply(text):
            text = text or ""
            return [s[3] for s in base_spans(text)], middle_word(text)

        return apply

    schema = pa.schema([("secrets", pa.list_(pa.string())), ("word", pa.string())])
    seen = cut(map_rows(docs.select(F.col(text_col).cast("string")), make, schema, "secrets array<string>, word string"))

    def sample(column):
        values = seen.select(column.alias("v")).where("v is not null").where(F.length("v") <= longest).distinct()
        return [r.v for r in values.orderBy(F.xxhash64("v"), "v").limit(examples).collect()]

    secrets = sample(F.explode("secrets"))
    return Formats(secrets, sample(F.col("word"))) if secrets else None


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 4000) -> DataFrame:
    """One row per document with its secrets.

    Columns: ``doc_id``; ``base`` (spans of the fixed patterns) and ``added``
    (tokens that look more like a credential than like a word), each an array
    of (kind, start, stop, value) in order of start, in code points with an
    exclusive stop.  A null or empty text has none.  Repeated rows each give their own row.
    """
    formats = infer_formats(docs, text_col, examples)

    def make():
        def apply(doc_id, text):
            text = text or ""
            base = base_spans(text)
            as_rows = lambda spans: [dict(zip(("kind", "start", "stop", "value"), s)) for s in spans]
            return doc_id, as_rows(base), as_rows(formats.added(text, base) if formats else [])

        return apply

    schema = pa.schema([("doc_id", pa.int64()), ("base", pa.list_(SPAN)), ("added", pa.list_(SPAN))])
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return map_rows(rows, make, schema, f"doc_id long, base {SPANS}, added {SPANS}")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans written as kind:start:end."""

    def make():
        def apply(doc_id, base, added):
            write = lambda spans: ",".join(f"{s['kind']}:{s['start']}:{s['stop']}" for s in spans)
            n = [sum(s["kind"] == k for s in base) for k in KINDS[:3]]
            every = sorted([*base, *added], key=lambda s: (s["start"], KINDS.index(s["kind"])))
            return doc_id, *n, hashlib.sha256(write(base).encode()).hexdigest(), write(every), len(added)

        return apply

    fields = [("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string()), ("n_added", pa.int64())]
    return map_rows(found, make, pa.schema(fields), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_added long")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; all other columns stay.

    Formats are learned from the whole input first; a second pass over the texts
    finds and replaces the spans.  Null texts stay null, and no row is dropped.
    """
    formats = infer_formats(docs, text_col)

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if text is None:
                return None
            base = base_spans(text)
            spans = base + (formats.added(text, base) if formats else [])
            out, at = [], 0
            for _, start, stop, _ in sorted(spans, key=lambda s: s[1]):
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, stop)
            return "".join([*out, text[at:]]) if spans else text

        return texts.map(one, na_action=None)

    return docs.withColumn(text_col, clean(F.col(text_col)))
