"""Corpus jobs: ``(spark, source) -> DataFrame`` over the tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chosen_path, cover_tree, decontaminate, filter_audit, language, licenses, packing, pii, quality, records,
    suffix_dedup, toxicity, vector_codes)
from ledgerlens.llm.storage import fold_of
from ledgerlens.session import fresh_folder


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return chosen_path.near_duplicates(read(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    return suffix_dedup.remove_repeated_passages(read(spark, source, "documents"), with_text=False)


def duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Groups of embeddings with one label and nearly the same direction."""
    return cover_tree.near_duplicate_vectors(read(spark, source, "embeddings"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences of 2,048 tokens: where each piece of each document lies, with a checksum of its ids."""
    pieces = packing.pack_sequences(read(spark, source, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of training."""
    scored = quality.score_quality(read(spark, source, "documents"), read(spark, source, "labels"),
                                   learn=fold_of("doc_id", 5) != 0)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    found = language.identify_language(read(spark, source, "documents"), learn=fold_of("doc_id", 4) != 2)
    return found.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    scored = toxicity.score_toxicity(read(spark, source, "documents"), read(spark, source, "labels"),
                                     learn=fold_of("doc_id", 4) != 2)
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, with the overlap of its question and answer."""
    return decontaminate.find_leaks(read(spark, source, "documents"), read(spark, source, "benchmark"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the rules find, and all spans."""
    spans = pii.find_personal_data(read(spark, source, "documents"))

    def listed(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.rule & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("spans", lambda s: s.rule)
    return spans.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(read(spark, source, "documents"))


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Eight-byte code of every embedding, its error and the error summed per label."""
    coded = vector_codes.compress_vectors(read(spark, source, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def token_records(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as binary token records and list them from the files: place, length and checksum of the ids."""
    path = fresh_folder(spark, "token-records")
    records.write_records(read(spark, source, "documents"), path)
    index = records.index_records(spark, path, fresh_folder(spark, "token-index"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What each of five common corpus filters removes at each step of every order, per language."""
    return filter_audit.audit_filters(read(spark, source, "documents"), read(spark, source, "labels"))
