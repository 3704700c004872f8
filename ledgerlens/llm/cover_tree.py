"""Near-duplicate embeddings by dual traversal of cover trees.

A cover tree holds nested levels of centres whose radii halve from level to
level.  Two trees are walked together, and a pair of nodes is dropped when
the distance of the centres exceeds both covering radii plus the threshold
distance, so exactly the pairs within the threshold remain.

Across the cluster, vectors with one label are compared with each other
only.  A large label is spread over the cells of shared centres; a vector
also visits every cell that may hold a neighbour.  Large cells are dealt into
blocks, and each block pair is one small task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise, prepare_session
from ledgerlens.operators.components import connected_components

BLOCK = 8192  # vectors of a block
MOST_CENTRES = 1024  # bounds the broadcast centres: 1,024 vectors
AT_ONCE = 512  # centres compared with the other tree at once


class CoverTree:
    """Levels of nodes over unit vectors: centre, true covering radius and range of children on the next level."""

    def __init__(self, points: np.ndarray, finest: float):
        self.points = points
        groups, radius = [np.arange(len(points))], 2.0
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while True:
            last = radius <= finest or all(len(g) == 1 for g in groups)
            children = [self._cover(g, 0.0 if last else radius / 2) for g in groups]
            centres = np.array([g[0] for g in groups])
            reach = np.array([np.sqrt(np.maximum(2 - 2 * points[g] @ points[g[0]], 0)).max() + 1e-7 if len(g) > 1 else 0.0
                              for g in groups])
            self.levels.append((centres, reach, np.cumsum([0, *(len(c) for c in children)])))
            groups, radius = [g for c in children for g in c], radius / 2
            if last:
                break
        alone = np.array([g[0] for g in groups])
        self.levels.append((alone, np.zeros(len(alone)), np.arange(len(alone) + 1)))

    def _cover(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Split ``members`` so that each part lies within ``radius`` of its first member."""
        if not radius or len(members) == 1:
            return [members[i:i + 1] for i in range(len(members))]
        parts, near = [], 1 - radius * radius / 2
        while len(members):
            inside = self.points[members] @ self.points[members[0]] >= near
            inside[0] = True
            parts.append(members[inside])
            members = members[~inside]
        return parts


def close_pairs(left: CoverTree, right: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs whose vectors have at least this cosine, by walking both trees together."""
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-7
    found: list[tuple[np.ndarray, np.ndarray]] = []
    depth = max(len(left.levels), len(right.levels))

    def level(tree: CoverTree, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
        """The tree's level for step ``at``; a shallower tree waits at its points."""
        return *tree.levels[min(at, len(tree.levels) - 1)], at < len(tree.levels) - 1

    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        at, a, b = stack.pop()
        (ca, ra, sa, more_a), (cb, rb, sb, more_b) = level(left, at), level(right, at)
        nodes, where = np.unique(a, return_inverse=True)
        keep = np.zeros(len(a), bool)
        if len(a) > 0.05 * len(nodes) * len(sb):  # many pairs: one matrix product for all
            for start in range(0, len(nodes), AT_ONCE):
                cosines = left.points[ca[nodes[start:start + AT_ONCE]]] @ right.points[cb].T
                rows = np.flatnonzero((where >= start) & (where < start + AT_ONCE))
                keep[rows] = _near(cosines[where[rows] - start, b[rows]], ra[a[rows]] + rb[b[rows]], reach, cosine)
        else:
            for start in range(0, len(a), 1 << 16):
                s = slice(start, start + (1 << 16))
                cosines = np.einsum("ij,ij->i", left.points[ca[a[s]]], right.points[cb[b[s]]])
                keep[s] = _near(cosines, ra[a[s]] + rb[b[s]], reach, cosine)
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if at >= depth - 1:
            found.append((ca[a], cb[b]))
            continue
        for tree_more, starts, first in ((more_a, sa, True), (more_b, sb, False)):
            if tree_more:
                node = a if first else b
                count = starts[node + 1] - starts[node]
                row = np.repeat(np.arange(len(a)), count)
                child = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + starts[node[row]]
                a, b = (child, b[row]) if first else (a[row], child)
        order = np.argsort(a, kind="stable")
        for start in range(0, len(a), 1 << 21):  # bounds the memory of one step
            part = order[start:start + (1 << 21)]
            stack.append((at + 1, a[part], b[part]))
    return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))


def _near(cosines: np.ndarray, radii: np.ndarray, reach: float, cosine: float) -> np.ndarray:
    distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
    return np.where(radii > 0, distance <= radii + reach, cosines >= cosine)


def _unit(vector: list | None) -> bytes | None:
    """The vector scaled to length one, as doubles; ``None`` if it has no direction."""
    if not vector or any(v is None for v in vector):
        return None
    values = np.asarray(vector, np.float64)
    if not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return (values / math.sqrt(values @ values)).tobytes()


def _units(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"),
             pa.array([_unit(v) for v in batch.column("embedding").to_pylist()], pa.binary())],
            names=["vec_id", "label", "unit"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _visits(batches, centres: np.ndarray, reach: float):
    """One row per vector and cell that may hold a neighbour of it."""
    for batch in batches:
        if not len(batch):
            continue
        distance = np.sqrt(np.maximum(2 - 2 * _matrix(batch.column("unit")) @ centres.T, 0))
        home = distance.argmin(axis=1)
        row, cell = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + 2 * reach + 1e-6)
        columns = [batch.column(c).take(pa.array(row)) for c in ("id", "label", "size", "copies", "unit")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                                         names=["id", "label", "size", "copies", "unit", "cell", "home"])


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index connected to each of ``n`` points."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between a block's residents and its visitors: a count per visitor and one link to its local root."""
    ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
    points, home = _matrix(table.column("unit")), table.column("resident").to_numpy(zero_copy_only=False)
    visits = table.column("visitor").to_numpy(zero_copy_only=False)
    inside, outside = np.flatnonzero(home), np.flatnonzero(visits)
    if not len(inside) or not len(outside):
        return pa.table({"id": ids[:0], "links": ids[:0], "root": ids[:0]})
    finest = math.sqrt(max(2 - 2 * cosine, 0)) / 2
    right = CoverTree(points[inside], finest)
    left = right if np.array_equal(inside, outside) else CoverTree(points[outside], finest)
    a, b = close_pairs(left, right, cosine)
    a, b = outside[a], inside[b]
    a, b = a[a != b], b[a != b]
    links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
    order = np.argsort(ids)
    place = np.argsort(order)
    root = ids[order][_roots(place[a], place[b], len(ids))][place]
    used = np.flatnonzero((links > 0) | (root != ids))
    return pa.table({"id": ids[used], "links": links[used], "root": root[used]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link all vectors of equal label whose cosine is at least ``cosine``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id reachable, itself
    included) and ``kept`` (``vec_id = component_id``).  Vectors with equal
    label and direction form one class that is compared once.

    A vector links with nothing if it, its label or its vec_id is null, if it
    has length zero, or if a component is null or not finite; its component
    is its own id, and it is kept.  Vectors of different dimension never
    link.  Rows that repeat a vec_id count as separate vectors with one id.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_session(spark)
    rows = materialise(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInArrow(_units, "vec_id long, label string, unit binary"), "units")
    usable = F.col("unit").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = materialise(
        rows.where(usable).groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.octet_length("unit")), "directions")

    reach = math.sqrt(max(2 - 2 * cosine, 0))
    sizes = classes.groupBy("size", "label").count().groupBy("size").agg(F.max("count")).collect()  # one row a dimension
    node_schema = "id long, label string, size int, copies long, unit binary, cell int, home boolean"
    links = None
    for size, largest in sizes:
        wanted = min(MOST_CENTRES, 1 + largest // BLOCK)
        same = classes.where(F.col("size") == size)
        sample = same.orderBy(F.xxhash64("id"), "id").limit(wanted).select("unit").toArrow()
        centres = _matrix(sample.column("unit"))
        visits = same.select("id", "label", "size", "copies", "unit").mapInArrow(
            lambda it, c=centres: _visits(it, c, reach), node_schema)
        places = visits.groupBy("label", "size", "cell").agg(
            F.ceil(F.count_if("home") / BLOCK).alias("blocks"), F.ceil(F.count("*") / BLOCK).alias("guests"))
        dealt = visits.join(places, ["label", "size", "cell"])
        row = F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int")
        column = F.pmod(F.xxhash64("id"), F.col("guests")).cast("int")
        everywhere = F.sequence(F.lit(0), F.greatest("guests", F.lit(1)).cast("int") - 1)
        all_blocks = F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)).cast("int") - 1)
        meets = F.array_union(
            F.when(F.col("home"), F.transform(everywhere, lambda g: F.struct(row.alias("r"), g.alias("g"))))
            .otherwise(F.array().cast("array<struct<r:int,g:int>>")),
            F.transform(all_blocks, lambda r: F.struct(r.alias("r"), column.alias("g"))))
        tasks = (dealt.withColumn("meet", F.explode(meets))
                 .withColumn("resident", F.col("home") & (F.col("meet.r") == row))
                 .withColumn("visitor", F.col("meet.g") == column)
                 .select("label", "cell", "meet", "id", "copies", "unit", "resident", "visitor"))
        part = tasks.groupBy("label", "cell", "meet").applyInArrow(
            lambda t: _compare(t, cosine), "id long, links long, root long")
        links = part if links is None else links.unionAll(part)
    if links is None:
        links = spark.createDataFrame([], "id long, links long, root long")
    links = materialise(links, "vector-links")
    component = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.join(counted, "id", "left").join(component, "id", "left")
             .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("class_id")))
    return (rows.join(found, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("class_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
