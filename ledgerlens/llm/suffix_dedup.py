"""Remove passages that repeat an earlier document, by sorting suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts in
a document with a smaller id.  Comparing every suffix with every other would
move each text many times over, so the work is narrowed in steps:

1. Every window of ``length`` bytes has an anchor, its k-gram with the
   smallest hash.  Equal windows have equal anchors, and one anchor serves a
   run of neighbouring windows.
2. Only anchors seen in at least two documents matter.  Their runs of
   windows travel as one short context each, once per shard of documents.
   Documents are sharded by content, so copies mostly share a shard and send
   their contexts together.
3. All suffixes of the contexts are ordered deep-shallow: a multikey sort to
   a shallow depth, then blind tries for groups with longer common prefixes.
   Equal windows end up side by side, which gives the smallest document of
   each window.
4. Each shard looks its contexts up and cuts its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import BROADCAST_IDS, materialise, prepare_session, raw_bytes
from ledgerlens.llm.words import BASE, INVERSE, PIECE, mix, power_table

GRAM = 16
SHARD_BYTES = 4 << 20
ROW_BYTES = 64  # what a row weighs besides its text, so that empty texts are dealt over shards too
SORT_BYTES = 1 << 20  # context bytes sorted at once
CROWDED = 1000  # shards; contexts of anchors seen in more are split into single windows
LAST = 2**63 - 1
ANCHOR_BITS = np.uint64(2**48 - 1)  # shorter anchors shuffle less; a chance match only sends a context in vain
SHALLOW = 16
_CODES = np.random.default_rng(50).integers(1, 2**64, 256, dtype=np.uint64)


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * power_table(INVERSE)[:len(sums)][starts])


def runs_of_windows(text: bytes, length: int) -> Iterator[tuple[bytes, int, np.ndarray, ...]]:
    """Runs of windows that share an anchor, piece by piece.

    Yields the piece, its offset in the text, prefix sums of its bytes'
    codes, each run's first window and end, and its anchor's hash.
    """
    for offset in range(0, len(text) - length + 1, PIECE):
        piece = text[offset:offset + PIECE + length - 1]
        codes = _CODES[np.frombuffer(piece, np.uint8)] * power_table(BASE)[:len(piece)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        grams = _hashes(sums, slice(0, len(piece) - GRAM + 1), slice(GRAM, None))
        low = (grams & ~np.uint64(2**20 - 1)) | np.arange(len(grams), dtype=np.uint64)
        wide, reach = length - GRAM + 1, 1
        while 2 * reach <= wide:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if wide > reach:
            low = np.minimum(low[:reach - wide], low[wide - reach:])
        anchor = (low & np.uint64(2**20 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        yield piece, offset, sums, first, np.append(first[1:], len(anchor)), grams[anchor[first]] & ANCHOR_BITS


def _ids(table: pa.Table) -> list[int]:
    return table.column("doc_id").fill_null(LAST).to_pylist()


def _texts(table: pa.Table) -> list[bytes]:
    return [t or b"" for t in raw_bytes(table.column("text").combine_chunks())]


def _anchors(table: pa.Table, length: int) -> pa.Table:
    """Distinct anchors of a shard; ``place`` is twice the shard, plus one if several documents have the anchor."""
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for doc, text in zip(_ids(table), _texts(table), strict=True):
        for *_, anchors in runs_of_windows(text, length):
            found.append(anchors)
            owner.append(np.full(len(anchors), doc, np.int64))
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(found)
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    several = (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)) if len(first) else first
    shard = table.column("shard")[0].as_py()
    return pa.table({"anchor": found[first].view(np.int64), "place": (2 * shard + several).astype(np.int32)})


def _contexts(table: pa.Table, shared: pa.Table, length: int) -> pa.Table:
    """Contexts of a shard's shared anchors: the bytes under a run of windows, once per shard."""
    seen: dict[bytes, list] = {}
    if len(table) and len(shared):
        wanted = shared.column("anchor").to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, crowded = wanted[order], shared.column("crowded").to_numpy()[order]
        for doc, text in zip(_ids(table), _texts(table), strict=True):
            for piece, _, sums, first, end, anchors in runs_of_windows(text, length):
                at = np.minimum(np.searchsorted(wanted, anchors), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == anchors)
                first, end, anchors, split = first[hit], end[hit], anchors[hit], crowded[at[hit]]
                if split.any():
                    count = np.where(split, end - first, 1)
                    row = np.repeat(np.arange(len(hit)), count)
                    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                    first, split, anchors = first[row] + step, split[row], anchors[row]
                    end = np.where(split, first + 1, end[row])
                if split.any():
                    anchors = np.where(split, _hashes(sums, first, end + length - 1), anchors)
                for a, b, key, alone in zip(first.tolist(), (end + length - 1).tolist(),
                                            anchors.view(np.int64).tolist(), split.tolist(), strict=True):
                    known = seen.setdefault(piece[a:b], [key, alone, doc, doc])
                    if doc < known[2]:
                        known[2] = doc
                    elif doc > known[3]:
                        known[3] = doc
    columns = list(zip(*seen.values(), strict=True)) or [[]] * 4
    shard = [table.column("shard")[0].as_py()] * len(seen) if seen else []
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(
        [list(seen), shard, *columns], CONTEXT_SCHEMA, strict=True)], schema=CONTEXT_SCHEMA)


CONTEXT_SCHEMA = pa.schema([("context", pa.binary()), ("shard", pa.int32()), ("key", pa.int64()),
                            ("split", pa.bool_()), ("low", pa.int64()), ("high", pa.int64())])


def _eight_bytes(data: np.ndarray, at: np.ndarray, order: str) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(f"{order}u8").ravel()


def _split(order: np.ndarray, rank: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the members of every group by ``key``; a group's rank is the position of its first member."""
    by = np.lexsort((key, rank))
    order, rank, key = order[by], rank[by], key[by]
    group = np.append(True, rank[1:] != rank[:-1])
    fresh = group | np.append(True, key[1:] != key[:-1])
    at = np.arange(len(order))
    within = np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    return order, rank + within


def deep_shallow_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Lexicographic ranks of the ``length``-byte suffixes of ``data`` at ``starts``; equal suffixes share one.

    A multikey sort on eight-byte words settles the first ``SHALLOW`` bytes.
    What is still tied shares a long prefix and goes through blind tries: the
    members of a trie node are compared once with the node's first member,
    skip to the first byte at which any of them differs, and branch there.
    """
    ranks = np.zeros(len(starts), np.int64)
    order, rank = np.arange(len(starts)), ranks.copy()
    for depth in range(0, SHALLOW, 8):
        if len(order):
            order, rank = _split(order, rank, _eight_bytes(data, starts[order] + depth, ">"))
    while len(order):
        first = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        size = np.diff(np.append(first, len(order)))
        leader = np.repeat(order[first], size)
        differs = np.full(len(order), length, np.int64)
        tied = np.flatnonzero(order != leader)
        for depth in [*range(SHALLOW, length - 8, 8), length - 8]:
            x = (_eight_bytes(data, starts[order[tied]] + depth, "<")
                 ^ _eight_bytes(data, starts[leader[tied]] + depth, "<"))
            lowest = (x & (~x + np.uint64(1))).astype(np.float64)  # a power of two marks the first difference
            apart = x != 0
            differs[tied[apart]] = depth + np.log2(lowest[apart]).astype(np.int64) // 8
            tied = tied[~apart]
        skip = np.repeat(np.minimum.reduceat(differs, first), size)
        leaf = skip == length
        ranks[order[leaf]] = rank[leaf]
        order, rank, skip = order[~leaf], rank[~leaf], skip[~leaf]
        if len(order):
            order, rank = _split(order, rank, data[starts[order] + skip])
    return ranks


def _owners(rows: pa.Table, length: int) -> pa.Table:
    """For every context the smallest document of each of its windows, as runs of equal owners.

    Equal contexts of many shards are sorted once; each shard gets the runs
    whose owner is smaller than its last document with that context.
    """
    packed = rows.column("context").combine_chunks().dictionary_encode()
    contexts, which = packed.dictionary.to_pylist(), packed.indices.to_numpy()
    low = np.full(len(contexts), LAST, np.int64)
    np.minimum.at(low, which, rows.column("low").to_numpy())
    sizes = np.array([len(c) for c in contexts], np.int64)
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(contexts)), windows)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(sizes) - sizes)[of] + inside
    data = np.frombuffer(b"".join(contexts), np.uint8)
    ranks = deep_shallow_ranks(data, starts, length)
    order = np.argsort(ranks, kind="stable")
    first = np.flatnonzero(np.append(True, ranks[order][1:] != ranks[order][:-1]))
    owner = np.empty(len(of), np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(low[of[order]], first),
                             np.diff(np.append(first, len(order))))
    begin = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (owner[1:] != owner[:-1])))
    end = np.append(begin[1:], len(of))
    runs = np.searchsorted(of[begin], np.arange(len(contexts) + 1))
    count = np.diff(runs)[which]
    row = np.repeat(np.arange(len(which)), count)
    run = runs[which[row]] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    use = owner[begin[run]] < rows.column("high").to_numpy()[row]
    row, run = row[use], run[use]
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    names = mix(np.add.reduceat(_CODES[data] * power_table(BASE)[place], begins)).view(np.int64)
    return pa.table({"shard": rows.column("shard").take(row), "name": names[which[row]],
                     "split": rows.column("split").take(row), "first": inside[begin[run]].astype(np.int32),
                     "until": (inside[end[run] - 1] + 1).astype(np.int32), "owner": owner[begin[run]]})


def _sorted_owners(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the key-ordered contexts into blocks of whole keys and find the owners block by block."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        while len(table):
            keys = table.column("key").to_numpy()
            ends = np.cumsum(pa.compute.binary_length(table.column("context")).to_numpy())
            room = SORT_BYTES - sum(t.column("context").nbytes for t in held)
            cut = int(np.searchsorted(ends, max(room, 0)))
            if cut < len(table):  # the block is full: close it where the key changes
                changes = np.flatnonzero(keys[max(cut, 1):] != keys[max(cut, 1) - 1:-1])
                if cut == 0 and held and held[-1].column("key")[-1].as_py() != keys[0]:
                    changes = np.array([-1])
                if len(changes):
                    cut = 0 if changes[0] < 0 else max(cut, 1) + int(changes[0])
                    block = pa.concat_tables([*held, table.slice(0, cut)])
                    yield from _owners(block, length).to_batches()
                    held, table = [], table.slice(cut)
                    continue
            held.append(table)
            break
    if held:
        yield from _owners(pa.concat_tables(held), length).to_batches()


def _cut(table: pa.Table, owners: pa.Table, length: int) -> pa.Table:
    """Remove the covered bytes of a shard's texts."""
    names = owners.column("name").to_numpy().view(np.uint64)
    by = np.argsort(names, kind="stable")
    names = names[by]
    begin, until, owner, split = (owners.column(c).to_numpy()[by] for c in ("first", "until", "owner", "split"))
    result: list[tuple] = []
    for given, doc, text in zip(table.column("doc_id").to_pylist(), _ids(table), _texts(table), strict=True):
        change = np.zeros(len(text) + 1, np.int32)
        for _, offset, sums, first, end, _ in runs_of_windows(text, length) if len(names) else ():
            wanted = _hashes(sums, first, end + length - 1)
            left, right = (np.searchsorted(names, wanted, side) for side in ("left", "right"))
            places, lefts, rights = [first], [left], [right]
            if split.any():
                every = _hashes(sums, slice(0, len(sums) - length), slice(length, None))
                left, right = (np.searchsorted(names, every, side) for side in ("left", "right"))
                places, lefts, rights = [first, np.arange(len(every))], [*lefts, left], [*rights, right]
            place, left, right = (np.concatenate(x) for x in (places, lefts, rights))
            hit = np.flatnonzero(right > left)
            count = right[hit] - left[hit]
            row = np.repeat(left[hit], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = np.repeat(place[hit], count)[owner[row] < doc] + offset
            row = row[owner[row] < doc]
            np.add.at(change, place + begin[row], 1)
            np.add.at(change, place + until[row] + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
        result.append((given, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*result) if result else [[]] * 6, RESULT_SCHEMA)], schema=RESULT_SCHEMA)


RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                           ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _sharded(docs: DataFrame) -> DataFrame:
    """Add ``shard``: texts with the same smallest hash of two neighbouring words, as copies have, stay together.

    A group of texts larger than a shard is dealt over as many shards as it fills.
    """
    weight = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    size = docs.agg(weight).first()[0] or 0
    words = F.split("text", " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    docs = docs.withColumn("alike", F.coalesce(F.array_min(pairs), F.lit(0)))
    large = materialise(docs.groupBy("alike").agg(F.ceil(weight / SHARD_BYTES).alias("parts"))
                        .where("parts > 1"), "large_groups")
    if large.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        large = F.broadcast(large)
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    shard = F.pmod(F.xxhash64("alike", part), F.lit(1 + size // SHARD_BYTES)).cast("int")
    return docs.join(large, "alike", "left").select("doc_id", "text", shard.alias("shard"))


def remove_repeated_passages(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """Drop every byte that a ``length``-byte string of an earlier document covers.

    "Earlier" means a smaller doc_id; strings are judged on the input, not on
    what is left of it, and never cross documents.  Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and, unless ``with_text`` is off, ``kept``, the
    remaining bytes joined (a cut may fall inside a UTF-8 character).

    A null text counts as empty.  Rows that repeat a doc_id never cut each
    other.  Rows without a doc_id come after all others.  Other columns are
    ignored.
    """
    if length < 32:
        raise ValueError("passages must have at least 32 bytes")
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = _sharded(docs).groupBy("shard")

    every = Window.partitionBy("anchor")
    shared = (shards.applyInArrow(lambda t: _anchors(t, length), "anchor long, place int")
              .select("anchor", "place", F.count("*").over(every).alias("n"), F.max(F.col("place") % 2).over(every).alias("several"))
              .where("n > 1 or several = 1")
              .select("anchor", F.shiftright("place", 1).alias("shard"), (F.col("n") > CROWDED).alias("crowded")))
    contexts = shards.cogroup(shared.groupBy("shard")).applyInArrow(
        lambda t, w: _contexts(t, w, length),
        "context binary, shard int, key long, split boolean, low long, high long")
    answers = contexts.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda it: _sorted_owners(it, length),
        "shard int, name long, split boolean, first int, until int, owner long")
    result = shards.cogroup(answers.groupBy("shard")).applyInArrow(
        lambda t, a: _cut(t, a, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if with_text else result.drop("kept")
