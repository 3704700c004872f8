"""Text quality by a generalised additive model with pairwise interactions.

Every document becomes a row of surface features.  Training boosts shallow
trees on one feature at a time, in turns, and adds each tree to that
feature's lookup table; then it does the same for the pairs of features that
explain most of the remaining error.  Scoring only looks up bins and adds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import labelled_sample, prepare_session, raw_bytes
from ledgerlens.llm.words import word_hashes

FEATURES = ("log_bytes", "log_words", "word_length", "distinct_words", "repeated_neighbours", "upper_case", "digits",
            "bars", "exclamations", "symbols", "other_punctuation", "non_ascii", "line_breaks", "commonest_byte",
            "distinct_word_pairs")
BINS, COARSE = 32, 8


def _byte_class(chars: bytes) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(chars)] = 1
    return mask


_CLASSES = np.stack([_byte_class(c) for c in (
    bytes(range(65, 91)), b"0123456789", b"|", b"!", b"#$%&*@^~=<>{}[]\\_+", b".,;:?'\"()-/", bytes(range(128, 256)), b"\n")])


def features(text: bytes | None) -> np.ndarray:
    """Surface features of a whole text, in the order of ``FEATURES``; zeros for an empty one."""
    if not text:
        return np.zeros(len(FEATURES))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = word_hashes(text)
    n, pairs = max(len(words), 1), words[1:] * np.uint64(3) + words[:-1]
    spaces = counts[32] + counts[9:14].sum()
    return np.array([np.log1p(len(text)), np.log1p(len(words)), (len(text) - spaces) / n, len(np.unique(words)) / n,
                     (words[1:] == words[:-1]).sum() / n, *(_CLASSES @ counts / len(text)), counts.max() / len(text),
                     len(np.unique(pairs)) / n])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per feature pair; scores are log-odds."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for j, edges in enumerate(self.edges):
            total += self.tables[j][np.searchsorted(edges, x[:, j])]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return total


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin for a tree of at most ``depth`` splits in a row."""
    total, mass = gradient.sum(), weight.sum()
    value = np.full(len(gradient), total / (mass + 1))
    if depth and len(gradient) > 1:
        left, heavy = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (heavy + 1) + (total - left) ** 2 / (mass - heavy + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (mass + 1) + 1e-9:
            value = np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                    _tree(gradient[cut:], weight[cut:], depth - 1)])
    return value


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best tree that cuts both features of a pair once: its gain and its leaf values."""
    g, w = (np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (gradient, weight))
    inner = slice(1, -1)

    def corners(m: np.ndarray) -> list[np.ndarray]:
        a, rows, columns = m[inner, inner], m[inner, -1:], m[-1:, inner]
        return [a, rows - a, columns - a, m[-1, -1] - rows - columns + a]

    sums, masses = corners(g), corners(w)
    gain = sum(s**2 / (m + 1) for s, m in zip(sums, masses, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = [s[i, j] / (m[i, j] + 1) for s, m in zip(sums, masses, strict=True)]
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaf
    return float(gain[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + 1)), table


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1, interactions: int = 6) -> AdditiveModel:
    """Boost shallow trees feature by feature, then over the most useful pairs."""
    quantiles = lambda column, bins: np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
    edges, coarse = ([quantiles(x[:, j], bins) for j in range(x.shape[1])] for bins in (BINS, COARSE))
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, coarse, float(np.log(mean / (1 - mean))), np.zeros((x.shape[1], BINS)), [])
    bins = [np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]
    wide = [np.searchsorted(e, x[:, j]) for j, e in enumerate(coarse)]
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(bins):
            g, h = (np.bincount(b, v, BINS) for v in slopes())
            step = rate * _tree(g, h, 2)
            model.tables[j] += step
            total += step[b]

    def crossed(i: int, j: int) -> tuple[float, np.ndarray]:
        return _quadrants(*(np.bincount(wide[i] * COARSE + wide[j], v, COARSE**2).reshape(COARSE, COARSE)
                            for v in slopes()))

    ranked = sorted(((crossed(i, j)[0], i, j) for i in range(len(bins)) for j in range(i)), reverse=True)
    model.pairs = [(i, j, np.zeros((COARSE, COARSE))) for _, i, j in ranked[:interactions]]
    for _ in range(rounds // 2):
        for i, j, table in model.pairs:
            step = rate * crossed(i, j)[1]
            table += step
            total += step[wide[i], wide[j]]
    return model


def _describe(batches):
    for batch in batches:
        rows = [features(t).tolist() for t in raw_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("target"), pa.array(rows, pa.list_(pa.float64()))],
                                         names=["target", "features"])


def _score(batches, model: AdditiveModel):
    for batch in batches:
        x = np.array([features(t) for t in raw_bytes(batch.column("text"))]).reshape(-1, len(FEATURES))
        score = 1 / (1 + np.exp(-model.log_odds(x)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = 20_000) -> DataFrame:
    """Probability that each whole text is of good quality (label 1).

    ``labels`` has ``doc_id`` and ``quality``; ``learn`` is a condition on
    ``doc_id`` that says which labels may be used.  The model is fitted on a
    hashed sample of about ``sample_rows`` labelled documents and sees texts
    only.  Returns ``doc_id`` and ``score``, one row per input row.

    Null and empty texts get the score of a text without words.  Null labels
    are ignored; without any label every score is one half.  Repeated rows
    and rows without a doc_id are scored like any other.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = labelled_sample(docs, labels, "quality", learn, sample_rows).select("target", "text").mapInArrow(
        _describe, "target int, features array<double>").toArrow()
    y = sample.column("target").to_numpy().astype(np.float64)
    x = np.array(sample.column("features").to_pylist() or np.zeros((0, len(FEATURES)))).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, y))  # the fit must not depend on the order in which rows arrive
    model = fit(x[order], y[order]) if len(y) else fit(np.zeros((2, len(FEATURES))), np.array([0.0, 1.0]), rounds=0)
    return docs.mapInArrow(lambda it: _score(it, model), "doc_id long, score double")
