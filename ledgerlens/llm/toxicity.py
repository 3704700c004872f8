"""Toxic texts by compression distance.

Two zstandard dictionaries are trained: one on the words that mark toxic
texts, one on the words of ordinary texts.  Each window of a text, a word
with the spaces around it, is compressed with both.  The saving of the toxic
dictionary says how much of the window it knows.  What a saving means depends
on the window's length and on how little is left of it, so thresholds are
calibrated for each combination.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import labelled_sample, materialise, prepare_session

EDGES = ".,;:!?|#$%&*\"'()[]{}<>=-_~"
REPEATS = 3  # a window is compressed three times over, so that even short ones pay for a match with either dictionary
LONGEST = 24  # longer windows share one threshold
DICTIONARY_WORDS = 20_000  # a dictionary holds no more
TOXIC_FROM = 0.3  # score from which a text counts as toxic
REMEMBERED = 400_000  # windows whose evidence a worker remembers


def windows(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


@dataclass
class CompressionModel:
    """Dictionary contents, evidence per (window length, compressed length, saving) and the logistic curve of the best evidence."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int, int], float]
    slope: float
    offset: float

    def open(self) -> "Scorer":
        return Scorer(self)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=9)
    return zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False, write_dict_id=False)


class Scorer:
    """The opened compressors of a model, with a bounded memory of windows."""

    def __init__(self, model: CompressionModel):
        self.model, self.known = model, {}
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def saving(self, window: str) -> tuple[int, int, int]:
        data = f" {window}".encode() * REPEATS + b" "
        toxic = len(self.toxic.compress(data))
        return min(len(window), LONGEST), toxic, len(self.ordinary.compress(data)) - toxic

    def evidence(self, text: str | None) -> float:
        """Evidence of the most toxic window of the whole text."""
        best, known = -10.0, self.known
        for window in set(windows(text or "")):
            value = known.get(window)
            if value is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                value = known[window] = self.model.evidence.get(self.saving(window), 0.0) if window else 0.0
            if value > best:
                best = value
        return max(best, 0.0)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.model.slope * self.evidence(text) + self.model.offset))))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of every text with the text's label."""
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist(), strict=True):
            found = list(set(windows(text)) - {""})
            yield pa.record_batch([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())],
                                  ["word", "target"])


def _cells(batches: Iterator[pa.RecordBatch], model: CompressionModel) -> Iterator[pa.RecordBatch]:
    """The distinct (length, compressed length, saving) of every text's windows with the text's label."""
    saving = lru_cache(REMEMBERED)(model.open().saving)
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist(), strict=True):
            cells = {saving(w) for w in set(windows(text)) if w}
            size, compressed, saved = zip(*cells, strict=True) if cells else ([], [], [])
            yield pa.record_batch([*(pa.array(c, pa.int32()) for c in (size, compressed, saved)),
                                   pa.array([label] * len(cells), pa.int32())],
                                  ["size", "compressed", "saving", "target"])


def _evidence(batches: Iterator[pa.RecordBatch], model: CompressionModel) -> Iterator[pa.RecordBatch]:
    scorer = model.open()
    for batch in batches:
        best = [scorer.evidence(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([pa.array(best, pa.float64()), batch.column("target")], ["evidence", "target"])


def _dictionaries(words: DataFrame, n1: int, n0: int, least: float) -> tuple[bytes, bytes]:
    """Words far more frequent in toxic texts than chance allows, strongest last, and ordinary ones.

    Only the dictionaries' contents reach the driver.
    """
    frequent = (F.col("toxic") >= 3) & (F.length("word") > 2)
    spread = F.sqrt((F.col("toxic") + F.col("ordinary")) / (n1 + n0) * (1 / n1 + 1 / n0))
    strength = (F.col("toxic") / n1 - F.col("ordinary") / n0) / spread
    marked = (words.where(frequent).withColumn("strength", strength).where(F.col("strength") >= least)
              .orderBy(F.desc("strength"), F.desc("word")).limit(DICTIONARY_WORDS).select("word").collect())
    plain = (words.where(~frequent & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "word")
             .limit(max(2 * len(marked), 50)).select("word").collect())
    # No match starts in the last bytes of a dictionary.
    return tuple((" " + " ".join(r[0] for r in reversed(rows)) + " " * 16).encode() for rows in (marked, plain))


def _logistic_curve(best: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset fitted to ``n`` texts of each evidence and label by Newton steps."""
    n1, n0 = (n * toxic).sum() + 1.0, (n * (1 - toxic)).sum() + 1.0
    slope, offset = 1.0, math.log(n1 / n0)
    x = np.stack([best, np.ones(len(best))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(slope * best + offset)))
        change = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + 0.1 * np.eye(2),
                                 x @ (n * (toxic - p)) - 0.1 * np.array([slope - 1, 0]))
        slope, offset = slope + change[0], offset + change[1]
    return float(slope), float(offset)


def train(sample: DataFrame, least: float = 6.0) -> CompressionModel | None:
    """Build both dictionaries from ``sample`` (``text``, ``target``) and calibrate them; None without both labels.

    ``least`` is the strength, in standard deviations, from which a word
    marks toxic texts; words that chance could have put there stay out, so
    the same texts can serve for the calibration.  Spark counts words,
    savings and evidence; the driver sees only those counts.
    """
    texts = dict(sample.groupBy("target").count().collect())
    n1, n0 = texts.get(1, 0), texts.get(0, 0)
    if not n1 or not n0:
        return None
    words = materialise(sample.mapInArrow(_words, "word string, target int").groupBy("word").agg(
        F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("ordinary")), "words")
    model = CompressionModel(*_dictionaries(words, n1, n0, least), {}, 0.0, 0.0)
    cells = sample.select("text", "target").mapInArrow(
        lambda it: _cells(it, model), "size int, compressed int, saving int, target int")
    known = cells.where("saving > 0").groupBy("size", "compressed", "saving").agg(
        F.sum("target"), F.sum(1 - F.col("target")))
    model.evidence = {
        (size, compressed, saving): math.log((toxic + 0.1) / (n1 + 1)) - math.log(
            (ordinary + 0.1 + (n0 + 1) / (n1 + 1)) / (n0 + 1))
        for size, compressed, saving, toxic, ordinary in known.collect() if toxic > 1}
    found = sample.select("text", "target").mapInArrow(lambda it: _evidence(it, model), "evidence double, target int")
    best, toxic, n = np.array(found.groupBy("evidence", "target").count().collect(), np.float64).T
    model.slope, model.offset = _logistic_curve(best, toxic, n)
    return model


def _score(batches: Iterator[pa.RecordBatch], model: CompressionModel) -> Iterator[pa.RecordBatch]:
    scorer = model.open()
    for batch in batches:
        scores = [scorer.score(t) for t in batch.column("text").to_pylist()]
        yield batch.drop_columns(["text"]).append_column("score", pa.array(scores, pa.float64()))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = 8_000) -> DataFrame:
    """Probability that each whole text is toxic (label 1).

    ``labels`` has ``doc_id`` and ``toxic``; ``learn`` is a condition on
    ``doc_id`` that says which labels may be used.  The model is fitted on a
    hashed sample of about ``sample_rows`` labelled documents and sees texts
    only.  Returns ``doc_id`` and ``score``, one row per input row.

    Null and empty texts get the score of a text without evidence.  Null
    labels are ignored; without labels of both kinds every score is 0.
    Repeated rows and rows without a doc_id are scored like any other.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = materialise(labelled_sample(docs, labels, "toxic", learn, sample_rows).where("text is not null")
                         .dropDuplicates(["text"]), "toxic-sample")
    model = train(sample)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return docs.mapInArrow(lambda it: _score(it, model), "doc_id long, score double")
