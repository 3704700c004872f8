"""Small helpers shared by the corpus operators: intermediate tables, Arrow columns, doc-id hashing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_folder, ship_library

# Rows of text vary from empty to many megabytes, so Arrow batches are cut by bytes, not only by rows.
ARROW_BATCH_BYTES = 8 << 20
# Lists of ids are broadcast only below this many rows of at most 32 bytes each (16 MB).
BROADCAST_IDS = 500_000


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the Python workers and bound the bytes of an Arrow batch."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts lineage so that a lost executor costs one re-read, and stops an
    expensive input from being computed again by every later use.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``gone``; rows without a doc_id stay.

    The ids are stored first.  A short list is broadcast, so the texts are
    not shuffled; a long one is joined by shuffling.
    """
    ids = materialise(gone.select("doc_id").where("doc_id is not null").distinct(), "ids")
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def raw_bytes(column: pa.Array) -> list:
    """UTF-8 bytes of an Arrow string column, ``None`` for nulls."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written in decimal, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(column.cast("string")), F.lit(folds))


def hashed_share(key: str, share: float) -> Column:
    """True for about ``share`` of all keys, always the same ones; a null key counts like any other."""
    return F.xxhash64(key) <= F.lit(min(int(share * 2**64), 2**64 - 1) - 2**63)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, learn: Column, rows: int) -> DataFrame:
    """At most about ``rows`` documents with a known 0/1 ``target``, chosen by a hash of their id.

    ``learn`` says which ids may be learnt from.  Returns ``doc_id``,
    ``text`` and ``target``.
    """
    known = labels.where(F.col(target).isin(0, 1) & learn).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(target).cast("int").alias("target"))
    share = min(1.0, rows / max(known.count(), 1))
    picked = known.where(hashed_share("doc_id", share))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # bounded by ``rows``
