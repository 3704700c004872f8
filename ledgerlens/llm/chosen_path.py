"""Near-duplicate documents by a chosen-path set similarity join.

Every document becomes the set of its distinct word shingles and a MinHash
signature.  Several independent trees branch the documents: a node picks a
few signature positions, and documents that agree there continue together.
Every document is first compared with the most similar of a few random hubs,
which joins groups of near copies without listing their pairs.  Nodes that
still hold several components are then compared exhaustively: small ones pair
by pair, crowded ones in blocks.  A large node branches further first if that
leaves fewer pairs to compare.  Signatures only propose pairs; each link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.block_join import links_in_groups
from ledgerlens.llm.storage import BROADCAST_IDS, materialise, prepare_session, raw_bytes
from ledgerlens.llm.words import mix, shingle_set
from ledgerlens.operators.components import connected_components

POSITIONS = 128
HUBS = 4
LARGE_NODE = 512  # documents above which a node may branch further
_FACTORS = np.random.default_rng(7).integers(0, 2**31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
NODE_SCHEMA = "node long, id long, bits1 long, bits2 long"
SET_SCHEMA = "doc_id long, n_shingles long, key1 long, key2 long, signature binary, bits1 long, bits2 long"


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of ``POSITIONS`` hash functions."""
    low = np.full(POSITIONS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(low, (_FACTORS[:, None] * short[None, start:start + 2048]).min(axis=1), out=low)
    return low


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for text in raw_bytes(batch.column("text")):
            shingles = shingle_set(text, size)
            low = signature(shingles)
            bits = np.packbits((low >> np.uint32(17)) & np.uint32(1)).view(np.int64)
            keys = [int(mix(shingles ^ np.uint64(s)).sum(dtype=np.uint64).astype(np.int64)) for s in (1, 2)]
            for column, value in zip(columns, (len(shingles), *keys, low.tobytes(), *bits.tolist()), strict=True):
                column.append(value)
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_shingles", "key1", "key2", "signature", "bits1", "bits2"])


def descend(nodes: np.ndarray, signatures: np.ndarray, extra: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of ``nodes[i]`` for the document with ``signatures[i]``: row numbers and child nodes.

    Every node has a first child and, for a share ``extra`` of the nodes, a
    second one.  Which positions a node looks at depends on the node alone.
    """
    first = mix(nodes + np.uint64(11))
    position = (first % np.uint64(POSITIONS)).astype(np.int64)
    step = 1 + (mix(nodes + np.uint64(13)) % np.uint64(POSITIONS - 1)).astype(np.int64)
    rows = np.arange(len(nodes))
    twice = np.flatnonzero((first >> np.uint64(40)).astype(np.float64) < extra * 2**24)
    rows = np.concatenate([rows, twice])
    where = np.concatenate([position, (position[twice] + step[twice]) % POSITIONS])
    value = signatures[rows, where].astype(np.uint64) << np.uint64(8)
    return rows, mix(nodes[rows] * np.uint64(0x9E3779B97F4A7C15) + value + where.astype(np.uint64))


def _branch(batches: Iterator[pa.RecordBatch], trees: int, levels: int, extra: float) -> Iterator[pa.RecordBatch]:
    """Nodes reached after ``levels`` levels, from the row's ``parent`` or from the roots of ``trees`` trees."""
    carried = ["id", "bits1", "bits2"] + ([] if trees else ["parent"])
    for batch in batches:
        if not len(batch):
            continue
        table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, POSITIONS)
        if trees:
            rows = np.repeat(np.arange(len(batch)), trees)
            nodes = mix(np.tile(np.arange(1, trees + 1, dtype=np.uint64), len(batch)))
        else:
            rows = np.arange(len(batch))
            nodes = batch.column("parent").to_numpy().astype(np.int64).view(np.uint64)
        for _ in range(levels):
            kept, nodes = descend(nodes, table[rows], extra)
            rows = rows[kept]
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes.view(np.int64)), *(batch.column(c).take(at) for c in carried)], names=["node", *carried])


def _likeness(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
    """Estimated Jaccard similarity from one bit of every signature position."""
    differing = F.bit_count(a1.bitwiseXOR(b1)) + F.bit_count(a2.bitwiseXOR(b2))
    return 1 - 2 * differing / F.lit(POSITIONS)


def _members(nodes: DataFrame, component: DataFrame | None) -> DataFrame:
    """Members of the nodes that hold more than one component, with the node's size and a few random hubs."""
    if component is None:
        nodes = nodes.withColumn("part", F.col("id"))
    else:
        nodes = (nodes.join(component.withColumnRenamed("component_id", "part"), "id", "left")
                 .withColumn("part", F.coalesce("part", "id")))
    picks = [F.min(F.struct(F.xxhash64("node", "id", F.lit(k)).alias("order"), "id", "bits1", "bits2", "part"))
             for k in range(HUBS)]
    hubs = (nodes.groupBy("node").agg(F.count("*").alias("n"), F.array_distinct(F.array(*picks)).alias("hubs"),
                                      F.min("part").alias("low"), F.max("part").alias("high"))
            .where("low != high").drop("low", "high"))
    return nodes.join(hubs, "node")


def _proposals(members: DataFrame, small: int, floor: float) -> DataFrame:
    """Likely pairs ``(a, b)`` of different components.

    Small nodes give all their pairs.  In larger nodes a document is paired
    with the most similar hub of all its nodes.
    """
    x = F.col("x")

    def likely(rows: DataFrame) -> DataFrame:
        return rows.select("x", F.explode(F.filter("others", lambda y: (y.part != x.part) & (
            _likeness(x.bits1, x.bits2, y.bits1, y.bits2) >= floor))).alias("y"))

    packed = (members.where((F.col("n") > 2) & (F.col("n") <= small)).groupBy("node")
              .agg(F.collect_list(F.struct("id", "part", "bits1", "bits2")).alias("others"))
              .select(F.explode("others").alias("x"), "others"))
    stars = members.select("n", F.struct("id", "part", "bits1", "bits2").alias("x"), F.col("hubs").alias("others"))
    likeness = _likeness(F.col("x.bits1"), F.col("x.bits2"), F.col("y.bits1"), F.col("y.bits2"))
    crowded = likely(stars.where(F.col("n") > small)).select(
        F.col("x.id").alias("x"), F.col("y.id").alias("y"), likeness.alias("likeness"))
    crowded = crowded.groupBy("x").agg(F.max_by("y", F.struct("likeness", -F.col("y"))).alias("y"))
    twos = likely(stars.where((F.col("n") == 2) & (F.col("n") <= small)))
    pairs = (crowded.select("x", "y").unionAll(twos.select("x.id", "y.id"))
             .unionAll(likely(packed).select("x.id", "y.id")))
    return pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the text of each row by its packed shingle set."""
    for batch in batches:
        packed = pa.array([shingle_set(t, size).tobytes() for t in raw_bytes(batch.column("text"))], pa.binary())
        yield batch.drop_columns(["text"]).append_column("shingles", packed)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles").to_pylist(), batch.column("o_shingles").to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity, as a stored table."""
    pairs = materialise(pairs.select("a", "b").distinct(), "pairs")
    near = F.broadcast if pairs.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else (lambda side: side)
    partners = near(pairs.groupBy("a").agg(F.collect_list("b").alias("bs")))
    hubs = near(pairs.select("b").distinct())
    left = (docs.join(partners, docs.doc_id == partners.a).select("a", "bs", "text")
            .mapInArrow(lambda it: _sets(it, size), "a long, bs array<long>, shingles binary")
            .select("a", F.explode("bs").alias("b"), "shingles"))
    right = (docs.join(hubs, docs.doc_id == hubs.b).select("b", "text")
             .mapInArrow(lambda it: _sets(it, size), "b long, shingles binary")
             .withColumnRenamed("shingles", "o_shingles"))
    links = left.join(right, "b").select("a", "b", "shingles", "o_shingles").mapInArrow(
        lambda it: _confirm(it, percent), "a long, b long")
    return materialise(links, "confirmed")


def _linked_in_blocks(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components of crowded nodes, as a stored table."""
    ids = members.select("id").distinct()
    ids = F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids
    sets = (docs.join(ids, docs.doc_id == ids.id).select("id", "text")
            .mapInArrow(lambda it: _sets(it, size), "id long, shingles binary"))
    return materialise(links_in_groups(members, sets, percent), "block-links")


def _branched(crowded: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Children of the nodes that two more levels leave with less than half of the pairs, and members of all others."""
    children = materialise(
        crowded.where(F.col("n") > LARGE_NODE).select("id", F.col("node").alias("parent"))
        .join(classes.select("id", "signature", "bits1", "bits2"), "id")
        .mapInArrow(lambda it: _branch(it, 0, 2, 1.0), f"{NODE_SCHEMA}, parent long"), "children")
    after = children.groupBy("parent", "node").agg(F.count("*").alias("m")).groupBy("parent").agg(
        F.sum(F.col("m") * F.col("m")).alias("after"))
    before = crowded.select(F.col("node").alias("parent"), "n").distinct()
    split = materialise(before.join(after, "parent").where("2 * after < n * n").select("parent"), "split")
    return (children.join(split, "parent", "left_semi").select("node", "id", "bits1", "bits2"),
            crowded.join(split.withColumnRenamed("parent", "node"), "node", "left_anti"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75, trees: int = 5, levels: int = 2,
                    small_node: int = 24) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``kept`` (``doc_id = component_id``).  Texts with equal sets form one
    class first, so a group of copies of any size enters the join once.

    ``trees`` independent trees with two children a node make a pair at the
    threshold meet with probability above 0.999, however deep they branch.
    Every node of several components is compared exhaustively in the end, so
    a pair that meets is found, also in large groups of documents that are
    all nearly similar enough.

    Null and empty texts have no shingles and link with nothing.  Rows that
    repeat a doc_id count as one document.  A row without a doc_id is never
    linked; its component is null and it is kept.  Other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialise(docs.mapInArrow(lambda it: _describe(it, shingle_words), SET_SCHEMA), "sets")
    classes = materialise(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("key1", "key2", "n_shingles")
        .agg(F.min(F.struct("doc_id", "signature", "bits1", "bits2")).alias("x"))
        .select("key1", "key2", "n_shingles", F.col("x.doc_id").alias("id"), "x.signature", "x.bits1", "x.bits2"), "classes")
    floor = percent / 100 - 0.22  # nearly four standard deviations of the estimate below the threshold

    nodes = materialise(classes.select("id", "signature", "bits1", "bits2").mapInArrow(
        lambda it: _branch(it, trees, levels, 1.0), NODE_SCHEMA), "nodes")
    # First each document's most similar hub: that joins nearly all of every group with one check a document.
    links = _confirmed(docs, _proposals(_members(nodes, None), 0, floor), shingle_words, percent)
    component = connected_components(links)
    pairs = blocks = None
    while True:
        members = materialise(_members(nodes, component), "members")
        likely = _proposals(members.where(F.col("n") <= small_node), small_node, floor)
        pairs = likely if pairs is None else pairs.unionAll(likely)
        crowded = members.where(F.col("n") > small_node).select("node", "id", "part", "n")
        large = not crowded.where(F.col("n") > LARGE_NODE).isEmpty()
        if large:
            nodes, crowded = _branched(crowded, classes)
        blocks = crowded if blocks is None else blocks.unionAll(crowded)
        if not large:
            break
    blocks = materialise(blocks.join(classes.select("id", "n_shingles"), "id").select("node", "id", "part", "n_shingles"), "crowded")
    links = links.unionAll(_confirmed(docs, pairs, shingle_words, percent))
    if not blocks.isEmpty():
        links = links.unionAll(_linked_in_blocks(docs, blocks, shingle_words, percent))
    component = connected_components(links)

    named = (classes.join(component, "id", "left")
             .select("key1", "key2", F.coalesce("component_id", "id").alias("class_id")))
    labelled = rows.select("doc_id", "n_shingles", "key1", "key2").join(named, ["key1", "key2"], "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return (labelled.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component_id))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
