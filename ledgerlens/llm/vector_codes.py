"""Product quantisation of vectors in exact integer arithmetic, with remembered grid cells.

Every vector is cut into parts, and each part is coded by the nearest entry
of its position's codebook.  Most of those comparisons can't matter: the
space of a part is cut into coarse cells, and an entry that is farther from
every point of a cell than some other entry is from any of them never wins
there.  The entries left for a cell are found once and remembered under the
cell; only they are compared with the parts that fall into it.

All sums are integer, so codes and codebooks don't depend on how the vectors
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise, prepare_session

SCALE = 4096
LARGEST = 2**28  # scaled components are clamped here, so that squared distances fit 64 bits
CELL_BITS = 9  # a cell is 512 steps, an eighth, wide in every direction
REMEMBERED = 200_000  # cells a part position remembers
SUMS_PER_LABEL = 500_000  # labels whose sums may be broadcast


class NearestEntry:
    """Nearest entries of one codebook (entries x components, integers); ties go to the lower index."""

    def __init__(self, entries: np.ndarray, cell_bits: int = CELL_BITS):
        self.entries, self.bits = entries.astype(np.int64), cell_bits
        self.known: dict[bytes, int] = {}

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Per cell the entries that some point of it may be nearest to, as bits of a number."""
        low = (cells.astype(np.int64) << self.bits)[:, None, :]
        high = low + (1 << self.bits) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        nearest, farthest = (nearest ** 2).sum(2), (farthest ** 2).sum(2)
        return (nearest <= farthest.min(1, keepdims=True)) @ (1 << np.arange(len(self.entries), dtype=np.int64))

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and the squared distance to it, for each row of ``parts``."""
        cells = np.ascontiguousarray((parts >> self.bits).astype(np.int32))
        keys = cells.view(f"V{cells.shape[1] * 4}").ravel().tolist()
        allowed = list(map(self.known.get, keys))
        if None in allowed:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            fresh = list({k for k, a in zip(keys, allowed, strict=True) if a is None})
            for i in range(0, len(fresh), 4096):
                block = fresh[i:i + 4096]
                found = self._candidates(np.frombuffer(b"".join(block), np.int32).reshape(len(block), -1))
                self.known.update(zip(block, found.tolist(), strict=True))
            allowed = [self.known[k] if a is None else a for k, a in zip(keys, allowed, strict=True)]
        allowed = np.array(allowed, np.int64)
        best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(allowed >> i & 1)
            apart = parts[rows] - entry
            distance = np.einsum("ij,ij->i", apart, apart)
            closer = distance < least[rows]
            rows = rows[closer]
            best[rows], least[rows] = i, distance[closer]
        return best, least


def _scale(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Scaled vectors as little-endian 32-bit integers, without rows that hold nulls or non-finite components."""
    padded = -(-width // parts) * parts
    for batch in batches:
        rows = batch.column("vector")
        values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), width)
        sound = np.isfinite(values).all(1)
        whole = np.zeros((int(sound.sum()), padded), "<i4")
        whole[:, :width] = np.clip(np.floor(values[sound] * SCALE), -LARGEST, LARGEST)
        data = pa.array([r.tobytes() for r in whole], pa.binary())
        yield batch.drop_columns(["vector"]).filter(pa.array(sound)).append_column("steps", data)


def _matrix(batch: pa.RecordBatch, books: list[np.ndarray]) -> list[np.ndarray]:
    """The scaled vectors of a batch, one matrix per part position."""
    data = b"".join(batch.column("steps").to_pylist())
    return np.split(np.frombuffer(data, "<i4").astype(np.int64).reshape(batch.num_rows, -1), len(books), axis=1)


def _sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per part position and entry, how many parts are nearest to it and their sum."""
    finders = [NearestEntry(b) for b in books]
    counts = [np.zeros(len(b), np.int64) for b in books]
    sums = [np.zeros_like(b) for b in books]
    for batch in batches:
        if batch.num_rows:
            for finder, part, count, total in zip(finders, _matrix(batch, books), counts, sums, strict=True):
                entry, _ = finder.assign(part)
                count += np.bincount(entry, minlength=len(count))
                for e in np.unique(entry):
                    total[e] += part[entry == e].sum(0)
    rows = [(p, e, int(n), t.tolist()) for p, (count, total) in enumerate(zip(counts, sums, strict=True))
            for e, (n, t) in enumerate(zip(count, total, strict=True)) if n]
    part, entry, n, total = zip(*rows, strict=True) if rows else ([], [], [], [])
    yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n, pa.int64()),
                           pa.array(total, pa.list_(pa.int64()))], ["part", "entry", "n", "total"])


def _code(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    finders = [NearestEntry(b) for b in books]
    for batch in batches:
        codes, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
        if batch.num_rows:
            for i, (finder, part) in enumerate(zip(finders, _matrix(batch, books), strict=True)):
                codes[:, i], distance = finder.assign(part)
                error += distance
        yield (batch.drop_columns(["steps"]).append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
               .append_column("error", pa.array(error)))


def fit_codebooks(steps: DataFrame, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """Codebooks after ``rounds`` rounds, started from the vectors with the smallest ids.

    Only the codebooks and one sum per entry pass through the driver.
    """
    first = steps.orderBy("vec_id", "steps").limit(entries).select("steps").collect()
    start = np.frombuffer(b"".join(r[0] for r in first), "<i4").astype(np.int64).reshape(len(first), -1)
    books = np.split(start, parts, axis=1)
    size = start.shape[1] // parts
    for _ in range(rounds):
        sums = steps.select("steps").mapInArrow(lambda it, b=books: _sums(it, b),
                                                "part int, entry int, n long, total array<long>")
        totals = sums.groupBy("part", "entry").agg(
            F.sum("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)]).collect()
        books = [b.copy() for b in books]
        for part, entry, n, *total in totals:
            books[part][entry] = [int(t) // n for t in total]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Code every vector by ``parts`` codebooks of up to ``entries`` (at most 256) entries.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``.  Components are
    scaled to whole 4096ths, rounded down.  Returns ``vec_id``, ``label``,
    ``code`` (one byte per part), ``error`` (squared distance to the coded
    vector, in those units), ``label_error`` (summed over the vectors with
    the same label, nulls together) and ``codebooks_sha256``.

    Vectors that are null or hold null or non-finite components are left out,
    as are those of another length than the sound vector with the smallest
    id.  A length that ``parts`` doesn't divide is filled up with zeros, and
    components beyond 65,536 count as that.  Rows that repeat an id are coded
    one by one.  Other columns are ignored; an empty table gives no rows.
    """
    prepare_session(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = vectors.where(sound & (F.size("vector") > 0)).orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(
        F.size("vector")).first()
    columns = "vec_id long, label long, code binary, error long"
    if first is None:
        return vectors.sparkSession.createDataFrame([], f"{columns}, label_error long, codebooks_sha256 string")
    width = first[0]
    steps = materialise(vectors.where(F.size("vector") == width).mapInArrow(
        lambda it: _scale(it, width, parts), "vec_id long, label long, steps binary"), "steps")
    books = fit_codebooks(steps, parts, entries, rounds)
    coded = materialise(steps.mapInArrow(lambda it: _code(it, books), columns), "codes")
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    if errors.limit(SUMS_PER_LABEL + 1).count() <= SUMS_PER_LABEL:
        errors = F.broadcast(errors)
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
            .withColumn("codebooks_sha256", F.lit(digest)))
