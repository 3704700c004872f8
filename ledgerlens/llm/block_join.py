"""Links inside crowded groups of similar documents, by comparing blocks of whole shingle sets.

The members of a group are dealt into blocks, and every pair of blocks is
compared on its own.  Products of 0/1 matrices give the sizes of all
intersections at once.  A pair of blocks returns only links that join parts
not yet joined there, so the result grows with the documents, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # documents of a block
BLOCK_SHINGLES = 1 << 20  # bounds the memory of blocks of long texts
OWN_BLOCKS = 256  # a part with more members gets blocks of its own, which are not compared with each other
COLUMNS = 4096  # shingles in one matrix product


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set on the left with every set on the right."""
    total = np.zeros((len(left), len(right)))
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if not len(shared):
        return total
    sides = []
    for sets in (left, right):
        every, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, every), len(shared) - 1)
        kept = np.flatnonzero(shared[at] == every)
        kept = kept[np.argsort(at[kept], kind="stable")]
        sides.append((row[kept], at[kept]))
    for first in range(0, len(shared), COLUMNS):
        dense = []
        for (row, at), n in zip(sides, total.shape, strict=True):
            here = slice(*np.searchsorted(at, (first, first + COLUMNS)))
            dense.append(np.zeros((n, min(COLUMNS, len(shared) - first)), np.float32))
            dense[-1][row[here], at[here] - first] = 1
        total += dense[0] @ dense[1].T
    return total


def joining(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the parts ``left`` of the rows and ``right`` of the columns as far as all of ``linked`` do."""
    names, parts = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = list(range(len(names)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    chosen = []
    while True:
        now = np.array([find(x) for x in range(len(names))])[parts]
        apart = linked & (now[:len(left), None] != now[None, len(left):])
        rows = np.flatnonzero(apart.any(axis=1))
        if not len(rows):
            return chosen
        for row, column in zip(rows.tolist(), apart[rows].argmax(axis=1).tolist(), strict=True):
            a, b = find(parts[row]), find(parts[len(left) + column])
            if a != b:
                root[a] = b
                chosen.append((row, column))


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for members in batch.column("members"):
            held = members.values
            second = held.field("second").to_numpy(zero_copy_only=False)
            ids, parts = held.field("id").to_numpy(), held.field("part").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in held.field("shingles").to_pylist()]
            x = np.flatnonzero(~second)
            y = np.flatnonzero(second) if second.any() else x
            if not len(x):
                continue
            left, right = [sets[i] for i in x], [sets[i] for i in y]
            both = intersections(left, right)
            either = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - both
            links += [(ids[x[i]], ids[y[j]]) for i, j in joining(100 * both >= percent * either, parts[x], parts[y])]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])


def links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all parts of each group which a similarity of ``percent`` / 100 joins.

    ``members`` has ``node`` (the group), ``id``, ``part`` (documents of one
    part are joined already) and ``n_shingles``; ``sets`` has the packed
    ``shingles`` of each ``id``.
    """
    def blocks(count: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(count / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    large, no_part = F.col("n") > OWN_BLOCKS, F.lit(None).cast("long")
    dealt = (members.groupBy("node", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
             .groupBy("node").agg(
                 F.collect_list(F.when(large, F.struct("part", blocks(F.col("n"), F.col("size")).alias("blocks")))).alias("own"),
                 F.coalesce(blocks(F.sum(F.when(~large, F.col("n"))), F.sum(F.when(~large, F.col("size")))), F.lit(0))
                 .alias("blocks"))
             .withColumn("deals", F.concat("own", F.array(F.struct(no_part.alias("part"), F.col("blocks").alias("blocks")))))
             .select("node", "deals", F.flatten(F.transform(F.filter("deals", lambda d: d.blocks > 0), lambda d: F.transform(
                 F.sequence(F.lit(0), d.blocks - 1),
                 lambda k: F.struct(d.part.alias("part"), F.concat_ws(":", k, d.part).alias("name"))))).alias("others")))
    mine = F.coalesce(F.get(F.filter("deals", lambda d: d.part == F.col("part")), F.lit(0)), F.element_at("deals", -1))
    placed = (members.join(dealt, "node").withColumn("mine", mine)
              .withColumn("name", F.concat_ws(":", F.pmod(F.xxhash64("id"), F.col("mine.blocks")), F.col("mine.part")))
              .select("node", "id", "part", "name", F.explode(F.filter(
                  "others", lambda o: ~F.coalesce(o.part == F.col("mine.part"), F.lit(False)))).alias("other"))
              .select("node", "id", "part", F.least("name", "other.name").alias("first"),
                      F.greatest("name", "other.name").alias("last"), (F.col("name") > F.col("other.name")).alias("second")))
    return (placed.join(sets, "id").groupBy("node", "first", "last")
            .agg(F.collect_list(F.struct("id", "part", "second", "shingles")).alias("members")).select("members")
            .mapInArrow(lambda it: _compare(it, percent), "a long, b long"))
