"""Pack tokenised documents into training sequences by harmonic packing.

A document is first cut into whole sequences, then into halves, quarters and
eighths of a sequence; a short tail is left.  Pieces fall into classes by
length: class k holds lengths that fit k times, but not k + 1 times, into a
sequence.  Each class fills its own sequences with exactly k pieces, so every
worker packs its documents alone, in one pass, without a shuffle.  Only the
tails cause padding, at most a ninth of their sequence.  What is left in open
sequences when a worker ends is joined and cut anew without any padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import prepare_session
from ledgerlens.llm.tokens import share_vocabulary, worker_encoder

# The split pattern of the published byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 1
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def load_encoder(ranks: bytes):
    """Byte-pair encoder from the lines of a rank file; gives the ids of the JSON vocabulary beside it."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut ``tokens`` into whole sequences, then halves down to eighths, then a tail."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    for part in (2, 4, 8):
        if rest >= capacity // part:
            lengths.append(capacity // part)
            rest -= capacity // part
    return lengths + [rest] * (rest > 0)


class Packer:
    """Open sequences of one worker; a piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, capacity: int, worker: int):
        self.capacity, self.next_id, self.open, self.rows = capacity, worker << 40, {}, []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            count = self.capacity // length
            pieces = self.open.setdefault(count, [])
            pieces.append((doc, start, ids[start:start + length], len(ids)))
            start += length
            if len(pieces) == count:
                self.close(self.open.pop(count))

    def finish(self) -> None:
        """Join what is left and cut it into full sequences and, at the end, powers of two."""
        left = [piece for count in sorted(self.open) for piece in self.open[count]]
        tokens = sum(len(piece[2]) for piece in left)
        room, pieces = 0, []
        for doc, start, ids, total in left:
            while len(ids):
                if not room:
                    room = size = min(self.capacity, 1 << (tokens.bit_length() - 1))
                    tokens -= size
                part, ids = ids[:room], ids[room:]
                pieces.append((doc, start, part, total))
                start += len(part)
                room -= len(part)
                if not room:
                    self.close(pieces)
                    pieces = []
        self.open = {}

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(SCHEMA)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)],
                                          schema=SCHEMA)


def _pack(batches: Iterator[pa.RecordBatch], ranks: bytes, definition: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(ranks)
    packer = Packer(capacity, TaskContext.get().partitionId())
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            try:
                ids = encoder.encode_to_numpy(text or "", allowed_special="all")
            except ValueError:  # a run of white space too long for its split pattern
                slower = worker_encoder(definition)
                ids = np.frombuffer(slower.encode([text])[0], f"<u{slower.width}").astype(np.uint32)
            packer.add(doc, np.append(ids, np.uint32(SEPARATOR)))
            if len(packer.rows) > 4000:
                yield packer.take()
    packer.finish()
    yield packer.take()


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens (a power of two).

    Each document becomes its token ids and a closing separator.  Returns one
    row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  The pieces of a sequence follow each
    other from offset 0; a sequence is padded at its end unless its length is
    a power of two.

    A null text counts as empty and yields the separator alone.  Repeated
    rows and rows without a doc_id are packed like any other; an empty table
    gives no rows.  ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    if capacity < 8 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two of at least 8")
    prepare_session(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # under 1 MB, whatever the corpus
    vocabulary = share_vocabulary(docs.sparkSession, tokenizer_dir)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda it: _pack(it, ranks.value, vocabulary.value, capacity),
                        "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
            .select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), "ids", "doc_tokens",
                    "sequence_id", "offset"))
