"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives every position
a probability for each language, and a document gets the mean over all its
positions.  Training is backpropagation through time in numpy on a bounded
sample; scoring runs all windows of a batch side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import hashed_share, prepare_session, raw_bytes

WINDOW, HIDDEN, SIDE_BY_SIDE = 64, 8, 4096


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid, in place."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


class ByteGRU:
    """Weights of both directions and of the output layer.

    ``embed[d]`` holds each byte's input to the update gate, reset gate and
    candidate of direction d; ``recur[d]`` the recurrent weights.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.embed = rng.normal(0, 0.3, (2, 256, 3 * HIDDEN)).astype(np.float32)
        self.recur = rng.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.out = rng.normal(0, 0.1, (2 * HIDDEN + 1, len(languages))).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.recur, self.out]

    def read(self, data: np.ndarray, d: int, tape: list | None = None) -> np.ndarray:
        """Hidden states (position, window, unit) of direction ``d`` for bytes (position, window)."""
        steps = range(len(data)) if d == 0 else range(len(data) - 1, -1, -1)
        states = np.empty((*data.shape, HIDDEN), np.float32)
        h = np.zeros((data.shape[1], HIDDEN), np.float32)
        for t in steps:
            a = self.embed[d].take(data[t], axis=0)
            gates = _gate(a[:, :2 * HIDDEN] + h @ self.recur[d][:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            c = np.tanh(a[:, 2 * HIDDEN:] + (r * h) @ self.recur[d][:, 2 * HIDDEN:])
            if tape is not None:
                tape.append((t, h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at every position."""
        logits = self.read(data, 0) @ self.out[:HIDDEN]
        logits += self.read(data, 1) @ self.out[HIDDEN:-1]
        logits += self.out[-1]
        np.exp(logits - logits.max(axis=-1, keepdims=True), out=logits)
        logits /= logits.sum(axis=-1, keepdims=True)
        return logits

    def gradients(self, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        tapes: list[list] = [[], []]
        states = np.concatenate([self.read(data, d, tapes[d]) for d in (0, 1)], axis=-1)
        logits = states @ self.out[:-1] + self.out[-1]
        p = np.exp(logits - logits.max(axis=-1, keepdims=True))
        p /= p.sum(axis=-1, keepdims=True)
        p[:, np.arange(data.shape[1]), target] -= 1
        p /= data.size
        d_out = np.vstack([np.tensordot(states, p, ((0, 1), (0, 1))), p.sum(axis=(0, 1))[None]])
        d_states = p @ self.out[:-1].T
        d_embed, d_recur = np.zeros_like(self.embed), np.zeros_like(self.recur)
        for d in (0, 1):
            back = np.zeros((data.shape[1], HIDDEN), np.float32)
            u = self.recur[d]
            for t, h, z, r, c in reversed(tapes[d]):
                back = back + d_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
                d_c = back * z * (1 - c * c)
                d_rh = d_c @ u[:, 2 * HIDDEN:].T
                d_gates = 0.25 * np.hstack([back * (c - h) * ((z > 0) & (z < 1)), d_rh * h * ((r > 0) & (r < 1))])
                d_a = np.hstack([d_gates, d_c])
                np.add.at(d_embed[d], data[t], d_a)
                d_recur[d] += np.hstack([h.T @ d_gates, (r * h).T @ d_c])
                back = back * (1 - z) + d_rh * r + d_gates @ u[:, :2 * HIDDEN].T
        return [d_embed, d_recur, d_out]


def train(windows: np.ndarray, target: np.ndarray, languages: list[str], steps: int = 500, batch: int = 128) -> ByteGRU:
    """Fit with Adam on random batches of windows (rows of ``WINDOW`` bytes)."""
    model, rng = ByteGRU(languages), np.random.default_rng(6)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.parameters()]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(model.parameters(), model.gradients(windows[pick].T, target[pick]), moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def cut_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes; the last row is filled up with spaces."""
    data = np.full(-(-len(text) // WINDOW) * WINDOW, 32, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    return data.reshape(-1, WINDOW)


def _predict(batches: Iterator[pa.RecordBatch], model: ByteGRU) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in raw_bytes(batch.column("text"))]
        pooled = np.zeros((len(texts), len(model.languages)))
        held, owner, size = [], [], 0

        def flush() -> None:
            rows, of = np.concatenate(held), np.concatenate(owner)
            for start in range(0, len(rows), SIDE_BY_SIDE):
                means = model.label(np.ascontiguousarray(rows[start:start + SIDE_BY_SIDE].T)).mean(axis=0)
                np.add.at(pooled, of[start:start + SIDE_BY_SIDE], means)

        for i, text in enumerate(texts):
            if text:
                held.append(cut_windows(text))
                owner.append(np.full(len(held[-1]), i))
                size += len(held[-1])
            if held and (size >= SIDE_BY_SIDE or i == len(texts) - 1):
                flush()
                held, owner, size = [], [], 0
        if held:
            flush()
        share = pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
        known = [bool(t) and any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
        named = [model.languages[k] if ok else "und" for k, ok in zip(share.argmax(axis=1), known, strict=True)]
        score = np.where(known, share.max(axis=1), 0.0)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named), pa.array(score)],
                                         names=["doc_id", "lang_pred", "score"])


def identify_language(docs: DataFrame, learn: Column, sample_docs: int = 3000, windows_per_doc: int = 8) -> DataFrame:
    """Predict the language of each whole text.

    The network learns from ``text`` and non-null ``lang`` of about
    ``sample_docs`` documents, taken by a hash of the id among those that
    meet ``learn``, and from ``windows_per_doc`` windows of each; predictions
    see texts only.  Returns ``doc_id``, ``lang_pred`` and ``score`` (mean
    probability over all positions), one row per input row.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text if there is nothing to learn from.  Repeated rows and rows
    without a doc_id are scored like any other.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"))
    known = docs.where(F.col("lang").isNotNull() & learn)
    share = min(1.0, sample_docs / max(known.select("lang").count(), 1))
    picked = known.where(hashed_share("doc_id", share))
    step = F.greatest(F.lit(1), F.floor(F.length("text") / windows_per_doc)).cast("int")  # pieces from all over the text
    pieces = picked.where(F.length("text") > 0).select("lang", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(windows_per_doc - 1)), lambda k: F.substring("text", k * step + 1, F.lit(WINDOW)))).alias("piece"))
    sample = pieces.where("piece != ''").orderBy("lang", "piece").toArrow()
    if not len(sample):
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    names = sample.column("lang").to_pylist()
    languages = sorted(set(names))
    windows = np.stack([cut_windows(t.encode())[0] for t in sample.column("piece").to_pylist()])
    model = train(windows, np.array([languages.index(n) for n in names]), languages)
    return docs.select("doc_id", "text").mapInArrow(lambda it: _predict(it, model),
                                                    "doc_id long, lang_pred string, score double")
