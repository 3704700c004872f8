"""Token ids as length-delimited binary records, with a separate index for reads in any order.

A record is framed like this, all numbers little-endian:

    8 bytes  length of the payload
    4 bytes  masked CRC-32 of the length
    n bytes  payload: doc_id (8 bytes), 1 if there is one else 0 (2 bytes), bytes per id (2 bytes), token ids
    4 bytes  masked CRC-32 of the payload

Masking rotates a checksum and adds a constant, so that checksums of data
that itself holds checksums stay useful.  A record with an empty payload is a
separator: readers skip it.  Spark's text writer copies the bytes of a row
unchanged and ends every row with a fixed separator, so giving it that empty
record lets Spark write the files itself, to any file system and with its
usual commit of finished tasks only.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise, prepare_session
from ledgerlens.llm.tokens import share_vocabulary, worker_encoder

END_OF_DOCUMENT = 0
FILE_BYTES = 16 << 20  # text bytes a file; a task holds one file while reading
ROWS = 2000  # texts encoded together: their pieces are all in memory
PLACES = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64()),
                    ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, masked_checksum(size), payload, masked_checksum(payload)))


SEPARATOR = frame(b"")


def pack_payload(doc_id: int | None, ids: bytes, width: int) -> bytes:
    return struct.pack("<qHH", doc_id or 0, doc_id is not None, width) + ids


def read_frames(content: bytes | memoryview | pa.Buffer) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """``(offset, bytes, doc_id, ids)`` of every record of a file; a damaged record is an error."""
    view, at = memoryview(content).cast("B"), 0
    while at < len(view):
        head = view[at:at + 12]
        size = int.from_bytes(head[:8], "little")
        end = at + 12 + size
        if len(head) < 12 or masked_checksum(head[:8]) != head[8:] or end + 4 > len(view):
            raise ValueError(f"damaged record length at byte {at}")
        payload = view[at + 12:end]
        if masked_checksum(payload) != view[end:end + 4]:
            raise ValueError(f"damaged record at byte {at}")
        if size:
            doc_id, known, width = struct.unpack_from("<qHH", payload)
            yield at, size + 16, doc_id if known else None, np.frombuffer(payload[12:], f"<u{width}").astype("<u4")
        at = end + 4


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(definition)
    closing = end.to_bytes(encoder.width, "little")
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            some = batch.slice(start, ROWS)
            ids = encoder.encode(some.column("text"))
            records = [frame(pack_payload(doc, i + closing, encoder.width)) for doc, i in
                       zip(some.column("doc_id").to_pylist(), ids, strict=True)]
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])


def write_records(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end: int = END_OF_DOCUMENT,
                  file_bytes: int = FILE_BYTES) -> None:
    """Encode every whole text, close it with the id ``end`` and write it to record files in the new folder ``path``.

    The documents lie in ascending ``doc_id`` order, within a file and from
    one file to the next; rows that share an id follow each other in the
    order of their texts' hashes, rows without one come last.  A null text
    has only the closing id.  Other columns are ignored; an empty table gives
    no records.  Files hold about ``file_bytes`` bytes of text each.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    vocabulary = share_vocabulary(spark, tokenizer_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    (docs.repartitionByRange(1 + size // file_bytes, *order).sortWithinPartitions(*order)
     .mapInArrow(lambda it: _encode(it, vocabulary.value, end), "record binary")
     .select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(path))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record of the given files; ``before`` counts the ids in front of it in its file."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows, before = [], 0
            for at, size, doc, ids in read_frames(content.as_buffer()):
                rows.append((doc, path, at, size, before, len(ids), zlib.crc32(ids)))
                before += len(ids)
            columns = list(zip(*rows, strict=True)) or [[]] * len(PLACES)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PLACES, strict=True)], schema=PLACES)


def _earlier_tokens(files: DataFrame) -> DataFrame:
    """For every file ``number`` the ``tokens`` of all files before it.

    Files are first summed a thousand at a time, so the one ordered pass over
    everything sees a thousandth of the files.
    """
    def earlier(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    files = files.withColumn("thousand", F.expr("number div 1000"))
    groups = (files.groupBy("thousand").agg(F.sum("tokens").alias("all"))
              .select("thousand", earlier("all", Window.orderBy("thousand")).alias("start")))
    return (files.withColumn("inside", earlier("tokens", Window.partitionBy("thousand").orderBy("number")))
            .join(groups, "thousand").select("number", (F.col("start") + F.col("inside")).alias("earlier")))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def index_records(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read the record files in ``path``, check them and write their offset index to the new folder ``index_path``.

    The index has one row per document: ``doc_id``, ``file``, ``offset`` and
    ``bytes`` of its record, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``.  It is small, so readers can shuffle or
    filter it and fetch only the records they want.
    """
    prepare_session(spark)
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("int")
    places = materialise(_files(spark, path).mapInArrow(
        _places, "doc_id long, file string, offset long, bytes long, before long, n_tokens long, ids_crc32 long")
        .withColumn("number", number), "places")
    earlier = _earlier_tokens(places.groupBy("number").agg(F.sum("n_tokens").alias("tokens")))
    places.join(earlier, "number").select(
        "doc_id", "file", "offset", "bytes", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens",
        "ids_crc32").write.parquet(index_path)
    return spark.read.parquet(index_path)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, wanted in zip(batch.column("content"), batch.column("wanted").to_pylist(), strict=True):
            content = memoryview(content.as_buffer())
            rows = [(doc, ids.tobytes()) for place in wanted for _, _, doc, ids in
                    read_frames(content[place["offset"]:place["offset"] + place["bytes"]])]
            columns = list(zip(*rows, strict=True)) or [[], []]
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary())],
                                  ["doc_id", "ids"])


def fetch_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records that ``wanted``, any rows of the index, points to: ``doc_id`` and ``ids``
    (little-endian unsigned 32-bit).

    Each file is read once for all its wanted records.  A record listed twice
    is returned twice.
    """
    prepare_session(spark)
    places = wanted.groupBy(F.col("file").alias("path")).agg(F.collect_list(F.struct("offset", "bytes")).alias("wanted"))
    return _files(spark, path).join(places, "path").select("content", "wanted").mapInArrow(
        _fetch, "doc_id long, ids binary")
