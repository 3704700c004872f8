"""Find benchmark items in training documents.

The test items form BM25 inverted indexes with impacts in blocks, one for each
class of item lengths.  For each index, every document is cut into overlapping
passages, long enough that one of them holds a whole item wherever it stands,
and each passage is a query:
block-max WAND returns all items above a share of the score that an item
gives itself.  To reach that share, a
passage must hold enough of an item's longest words, its guards, which are rare in any text; adding
up the guards of each item settles nearly all passages before the index is
walked.  What is found is verified on the
words of the item's question and answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import prepare_session, raw_bytes
from ledgerlens.llm.words import shingle_set, word_hashes

K1, B = 1.2, 0.75
POSTINGS_IN_BLOCK = 32
GUARDED = 0.65  # share of an item's score that its guards make up
ITEMS_IN_INDEX = 50_000  # a larger benchmark is split over several indexes
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]*\s*$)")


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item at its last sentence; one sentence is question and answer at once."""
    parts = _LAST_SENTENCE.split(text.strip(), maxsplit=1)
    return parts[0], parts[-1]


class ItemIndex:
    """Inverted index of the test items; impacts are BM25 weights over the item's score for its own text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        words = [word_hashes(t.encode()) for _, t in items]
        self.parts = [tuple(p.encode() for p in question_and_answer(t)) for _, t in items]
        seen = Counter(w for ws in words for w in set(ws.tolist()))
        mean = sum(map(len, words)) / max(len(words), 1) or 1.0
        posts: dict[int, list[tuple[int, float]]] = {}
        guards: dict[int, list[tuple[int, float]]] = {}
        for i, ws in enumerate(words):
            length = dict(zip(ws.tolist(), map(len, _WORD.findall(items[i][1].encode())), strict=True))
            weights = {w: math.log(1 + (len(items) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * len(ws) / mean)) for w, n in Counter(ws.tolist()).items()}
            total, guarded = sum(weights.values()), 0.0
            for w in sorted(weights, key=lambda w: (-length[w], w)):
                share = weights[w] / total
                posts.setdefault(w, []).append((i, share))
                if guarded < GUARDED:
                    guards.setdefault(w, []).append((i, share))
                    guarded += share
        self.terms = np.array(sorted(posts), np.uint64)
        self.ids = [np.array([i for i, _ in posts[w]]) for w in self.terms.tolist()]
        self.impacts = [np.array([x for _, x in posts[w]]) for w in self.terms.tolist()]
        self.most = np.array([x.max() for x in self.impacts])
        kept = [guards.get(w, []) for w in self.terms.tolist()]
        self.guard_from = np.cumsum([0, *map(len, kept)])
        self.guard_item, self.guard_share = (np.array([g[k] for gs in kept for g in gs]) for k in (0, 1))
        self.block_most = [np.maximum.reduceat(x, np.arange(0, len(x), POSTINGS_IN_BLOCK)) for x in self.impacts]

    def guarded_passages(self, at: np.ndarray, step: int, steps: int, least: float) -> np.ndarray:
        """Passages, ``steps`` steps long and numbered by step, whose words hold ``least`` of some item's guards.

        ``at`` has the term of each word of a text, or -1.
        """
        place = np.flatnonzero(at >= 0)
        count = np.diff(self.guard_from)[at[place]]
        row = np.repeat(np.arange(len(place)), count)
        guard = self.guard_from[at[place[row]]] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        last = place[row] // step
        passage = (last[:, None] - np.arange(steps)).ravel()
        item, share = (np.repeat(x[guard], steps) for x in (self.guard_item, self.guard_share))
        pairs, which = np.unique(passage * len(self.items) + item, return_inverse=True)
        enough = pairs[np.bincount(which, share, len(pairs)) >= least - 1e-9] if len(pairs) else pairs
        return np.unique(np.maximum(enough // len(self.items), 0).astype(np.int64))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Block-max WAND: every item whose impacts for ``terms`` add up to ``least`` or more."""
        found, at = [], {t: 0 for t in terms}
        while at:
            order = sorted(at, key=lambda t: self.ids[t][at[t]])
            bound, pivot = 0.0, None
            for k, t in enumerate(order):
                bound += self.most[t]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            item = self.ids[order[pivot]][at[order[pivot]]]
            while pivot + 1 < len(order) and self.ids[order[pivot + 1]][at[order[pivot + 1]]] == item:
                pivot += 1
            lists = order[:pivot + 1]
            blocks = [int(np.searchsorted(self.ids[t], item)) for t in lists]
            reachable = sum(self.block_most[t][b // POSTINGS_IN_BLOCK] for t, b in zip(lists, blocks, strict=True)
                            if b < len(self.ids[t]))
            if reachable >= least:
                score = sum(self.impacts[t][b] for t, b in zip(lists, blocks, strict=True)
                            if b < len(self.ids[t]) and self.ids[t][b] == item)
                if score >= least:
                    found.append((int(item), float(score)))
            for t, b in zip(lists, blocks, strict=True):  # go past the pivot item
                b += int(b < len(self.ids[t]) and self.ids[t][b] == item)
                if b < len(self.ids[t]):
                    at[t] = b
                else:
                    del at[t]
        return found


def _share(part: bytes, words: np.ndarray, shingles: np.ndarray) -> float:
    """Share of the part's shingles, or of its words if it has fewer than five, that the text holds."""
    own = word_hashes(part)
    if len(own) >= 5:
        own, words = shingle_set(part), shingles
    return float(np.isin(own, words).mean()) if len(own) else 1.0


def length_classes(items: list[tuple[int, str]], words: int, step: int) -> list[tuple[ItemIndex, int]]:
    """The items in indexes by length, each with the factor by which its passages and steps are longer."""
    classes: dict[int, list[tuple[int, str]]] = {}
    for item in items:
        factor = 1
        while len(word_hashes(item[1].encode())) > (words - step) * factor:
            factor *= 2
        classes.setdefault(factor, []).append(item)
    return [(ItemIndex(held), factor) for factor, held in sorted(classes.items())]


def leaks(text: bytes, hashes: np.ndarray, index: ItemIndex, words: int, step: int, least: float,
          overlap: float) -> dict[int, tuple]:
    """Items of ``index`` that the text with these word hashes holds: position to (score, question share, answer share)."""
    if not len(hashes) or not len(index.terms):
        return {}
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[at] == hashes
    found: dict[int, tuple] = {}
    shingles = None
    for k in index.guarded_passages(np.where(known, at, -1), step, words // step, least - 1 + GUARDED).tolist():
        inside = slice(k * step, k * step + words)
        for item, score in index.search(np.unique(at[inside][known[inside]]).tolist(), least):
            if item in found and found[item][0] >= score:
                continue
            shingles = shingle_set(text) if shingles is None else shingles
            question, answer = index.parts[item]
            shares = tuple(_share(part, hashes[inside], shingles) for part in (question, answer))
            if min(shares) >= overlap:
                found[item] = (score, *shares)
    return found


def _search(batches: Iterator[pa.RecordBatch], indexes: list[tuple[ItemIndex, int]], words: int, step: int,
            *settings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), raw_bytes(batch.column("text")), strict=True):
            hashes = word_hashes(text)
            rows += [(doc, index.items[i][0], *values) for index, factor in indexes
                     for i, values in leaks(text or b"", hashes, index, words * factor, step * factor, *settings).items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["doc_id", "item_id", "score", "question_share", "answer_share"])


def find_leaks(docs: DataFrame, items: DataFrame, passage_words: int = 96, step: int = 32, least: float = 0.7,
               overlap: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``,
    ``item_id``, ``score`` (share of the item's own BM25 score),
    ``question_share`` and ``answer_share`` (of the five-word shingles, or of
    the words of a shorter part).  Both shares must reach ``overlap``, which
    leaves room for a first or last word that is joined to its surroundings.
    ``passage_words`` and ``step`` are for items of at most their difference
    in words; both double for each class of longer items.

    Null and empty texts hold nothing and are never found; items without an
    id or words are ignored.  Repeated documents each give their rows.  The
    indexes of at most ``ITEMS_IN_INDEX`` items are broadcast; larger benchmarks
    are searched part by part.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "item_id is not null and text rlike '\\\\S'").distinct()
    parts = 1 + items.count() // ITEMS_IN_INDEX
    result = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        indexes = docs.sparkSession.sparkContext.broadcast(length_classes([tuple(r) for r in rows], passage_words, step))
        found = docs.mapInArrow(
            lambda it, indexes=indexes: _search(it, indexes.value, passage_words, step, least, overlap),
            "doc_id long, item_id long, score double, question_share double, answer_share double")
        result = found if result is None else result.unionAll(found)
    return result
