"""How the filters of a corpus interact: what each removes in every possible order.

A set of filters that have already run is a state; running one more is an
edge from that state to a larger one.  All orders of five filters are paths
through these 32 states and share the same 80 edges.  So the documents are
reduced to counts per combination of failed filters, and what an edge removes
is worked out once.  Counting the paths that reach the start of an edge and
those that leave its end says in how many orders the edge occurs.  That
weight gives each filter's Shapley value, its average effect over all orders;
the steps of a single order are read from the same edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise, prepare_session, raw_bytes

FILTERS = "ABCDE"  # few words, few distinct words, many capitals, special signs, copy of an earlier document
NO_ID = 2**63 - 1
_CAPITALS = bytes(range(65, 91))
_INSIDE = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
_SIGNS = b"#$%&*|"


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that ``text`` fails."""
    words = text.split()  # bytes are split at space and 0x09-0x0D only
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _INSIDE))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * points) << 2
            | (len(text.translate(None, _SIGNS)) < len(text)) << 3)


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in raw_bytes(batch.column("text"))]
        yield (batch.drop_columns(["text"])
               .append_column("failed", pa.array([failed_filters(t) for t in texts], pa.int32()))
               .append_column("digest", pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts],
                                                 pa.binary())))


def count_paths(n: int) -> tuple[list[int], list[int]]:
    """For every state: in how many orders filters can have led to it, and can lead on from it to the full set."""
    states = 1 << n
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for f in range(n):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(states)):
        for f in range(n):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def _combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and combination ``failed`` of all five filters, with those of good and of toxic ones."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").alias("text"))
    seen = materialise(docs.mapInArrow(_examine, "doc_id long, part string, failed int, digest binary"), "examined")
    # The id is part of the key, so that a text with very many copies stays spread out.
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.coalesce("copy", F.lit(1 << FILTERS.index("E")))
    return (seen.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + copy).alias("failed"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters removes at each step of all 120 orders, per language.

    A document fails A with fewer than 200 words, B if under half of its
    words are distinct, C if over 3% of its characters are capitals A-Z, D
    with any of ``#$%&*|`` and E if a document with a smaller doc_id has the
    same text.  ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.

    Returns one row per ``part`` (language), ``filter_order`` and ``step``:
    ``kept`` documents after the step, ``removed`` by it, ``redundant`` ones
    that fail its filter but were gone before, ``unique_fails`` that fail no
    other filter, ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, the filter's removals summed over all orders.

    Null texts count as empty, null languages as the empty string.  Rows that
    repeat a doc_id aren't copies of each other; rows without one come after
    all others.  Other columns are ignored; an empty table gives no rows.
    """
    prepare_session(docs.sparkSession)
    n = len(FILTERS)
    reaching, leaving = count_paths(n)
    edges = [(state, f, reaching[state] * leaving[state | 1 << f])
             for state in range(1 << n) for f in range(n) if not state >> f & 1]
    steps = [("".join(FILTERS[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
             for order in permutations(range(n)) for i in range(n)]
    spark = docs.sparkSession
    edges = F.broadcast(spark.createDataFrame(edges, "state int, filter int, orders long"))
    steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, state int, filter int"))

    fails, bit = F.col("failed"), F.call_function("shiftleft", F.lit(1), F.col("filter"))
    survives = fails.bitwiseAND(F.col("state")) == 0
    hit = fails.bitwiseAND(bit) != 0

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    # At most 32 combinations a language meet the 80 edges.
    removals = (_combinations(docs, labels).crossJoin(edges).groupBy("part", "state", "filter", "orders")
                .agg(total(survives & ~hit).alias("kept"), total(survives & hit).alias("removed"),
                     total(~survives & hit).alias("redundant"), total(fails == bit).alias("unique_fails"),
                     total(survives & hit, "good").alias("good_lost"), total(survives & hit, "toxic").alias("toxic_lost")))
    removals = materialise(removals, "removals")
    shapley = removals.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return (removals.join(shapley, ["part", "filter"]).join(steps, ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
