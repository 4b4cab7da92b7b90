"""Document quality by attention over passages.

A document is a bag of passages.  Each passage is encoded from its own bytes: how
often pairs of character classes follow each other, and how much of it repeats.
A gated attention layer, learned from document labels alone, weighs the passages;
the score is a logistic function of the weighted passage representation, so a
document with a few bad passages is told from one that is bad throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workwarrant.llm.common import cut

PASSAGE = 512
CLASSES = 14
WIDTH = CLASSES * CLASSES + 3


def _class_table() -> np.ndarray:
    """Character class of each byte; bytes of letters beyond ASCII count as small letters."""
    of = np.full(256, 1, np.uint8)
    of[:33] = 0
    for k, group in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"'\"", b"|", b"-_", b"()[]{}<>", b"*#$%&@", b":;", b"/\\+=~^`"), 2):
        of[list(group)] = k
    of[10] = 0
    return of


CLASS_OF = _class_table()


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each 512 bytes of the whole text; an empty text has one row of zeros."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return np.zeros((1, WIDTH), np.float32)
    parts = []
    for start in range(0, len(raw), PASSAGE * 4096):
        part = raw[start : start + PASSAGE * 4096]
        n = -(-len(part) // PASSAGE)
        filled = np.zeros(n * PASSAGE, np.uint8)
        filled[: len(part)] = part
        at = np.arange(len(part) - 1) // PASSAGE
        kinds = CLASS_OF[part].astype(np.int64)
        pairs = np.bincount(at * CLASSES * CLASSES + kinds[:-1] * CLASSES + kinds[1:], minlength=n * CLASSES * CLASSES)
        rows = np.zeros((n, WIDTH), np.float32)
        length = np.full(n, PASSAGE, np.float32)
        length[-1] = len(part) - (n - 1) * PASSAGE
        rows[:, :-3] = np.sqrt(pairs.reshape(n, -1) / length[:, None])
        grid = filled.reshape(n, PASSAGE).astype(np.uint32)
        grams = np.sort(grid[:, :-3] | grid[:, 1:-2] << 8 | grid[:, 2:-1] << 16 | grid[:, 3:] << 24, axis=1)
        rows[:, -3] = ((grams[:, 1:] != grams[:, :-1]) & (grams[:, 1:] > 0)).sum(axis=1) / length
        rows[:, -2] = np.log1p(length) / 7
        rows[:, -1] = 1
        parts.append(rows)
    return np.concatenate(parts)


@dataclass
class AttentionModel:
    """Gated attention over encoded passages; ``weights`` holds its matrices by name."""

    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
        w = self.weights
        hidden = np.tanh(rows @ w["encode"])
        tanh, gate = np.tanh(hidden @ w["attend"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        energy = np.clip((tanh * gate) @ w["pick"], -30, 30)
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = power / np.repeat(np.add.reduceat(power, starts), sizes)
        document = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(document @ w["out"] + w["bias"][0], -30, 30)))
        return hidden, tanh, gate, attention, document, score

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Scores between 0 and 1 of documents given as their encoded passages."""
        sizes = np.array([len(b) for b in bags])
        return self.forward(np.concatenate(bags), np.cumsum(sizes) - sizes, sizes)[-1]

    def step(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, starts = self.weights, np.cumsum(sizes) - sizes
        hidden, tanh, gate, attention, document, score = self.forward(rows, starts, sizes)
        error = (score - labels) / len(labels)
        back = np.repeat(error, sizes)[:, None] * w["out"]
        value = (back * hidden).sum(axis=1)
        energy = attention * (value - np.repeat(np.add.reduceat(attention * value, starts), sizes))
        product = energy[:, None] * w["pick"]
        to_tanh, to_gate = product * gate * (1 - tanh**2), product * tanh * gate * (1 - gate)
        to_hidden = (attention[:, None] * back + to_tanh @ w["attend"].T + to_gate @ w["gate"].T) * (1 - hidden**2)
        return {"encode": rows.T @ to_hidden, "attend": hidden.T @ to_tanh, "gate": hidden.T @ to_gate, "pick": (tanh * gate).T @ energy, "out": document.T @ error, "bias": np.array([error.sum()])}


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, width: int = 24, seed: int = 7) -> AttentionModel:
    """Learn the encoder, the attention and the output layer from document labels, by Adam."""
    rng = np.random.default_rng(seed)
    shape = {"encode": (WIDTH, width), "attend": (width, 12), "gate": (width, 12), "pick": (12,), "out": (width,), "bias": (1,)}
    model = AttentionModel({k: (rng.normal(size=s) * (0 if k == "bias" else s[0] ** -0.5)).astype(np.float32) for k, s in shape.items()})
    mean, spread = {k: 0.0 for k in shape}, {k: 0.0 for k in shape}
    step = 0
    for _ in range(epochs if len(set(labels.tolist())) > 1 else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            grads = model.step(np.concatenate([bags[i] for i in chosen]), np.array([len(bags[i]) for i in chosen]), labels[chosen])
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g**2
                model.weights[k] = (model.weights[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    if len(set(labels.tolist())) == 1:
        model.weights["bias"][0] = 9.0 if labels[0] else -9.0
        model.weights["out"][:] = 0
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", examples: int = 5000, passages: int = 1_000_000) -> AttentionModel:
    """Fit the model on the whole texts of at most ``examples`` labelled documents, with at most ``passages`` passages in all.

    The sample is the labelled ids with the smallest hashes; where it has too many passages, the last
    documents are left out.  Of conflicting labels of one document the lower counts.  Without labels every
    score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label_col).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(examples)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(t).astype(np.float16).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(bags, pa.binary())], ["id", "label", "bag"])

    encoded = cut(rows.mapInArrow(encode, "id long, label double, bag binary").withColumn("order", F.xxhash64("id")))
    sizes = sorted(encoded.select("order", F.length("bag").alias("size")).collect())
    fits = [s.order for s, total in zip(sizes, accumulate(s.size for s in sizes)) if total <= passages * WIDTH * 2]
    found = sorted(encoded.where(F.col("order") <= fits[-1]).collect() if fits else [], key=lambda r: (r.id, bytes(r.bag)))
    bags = [np.frombuffer(r.bag, np.float16).reshape(-1, WIDTH).astype(np.float32) for r in found]
    if not bags:
        return AttentionModel({"encode": np.zeros((WIDTH, 1), np.float32), "attend": np.zeros((1, 1)), "gate": np.zeros((1, 1)), "pick": np.zeros(1), "out": np.zeros(1), "bias": np.zeros(1)})
    return fit_attention(bags, np.array([r.label for r in found], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score between 0 and 1 from each whole text; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        out = np.empty(len(texts))
        for at in range(0, len(texts), 128):
            out[at : at + 128] = model.score([encode_passages(t) for t in texts.iloc[at : at + 128]])
        return pd.Series(out)

    return docs.withColumn(into, score(F.col(text_col)))
