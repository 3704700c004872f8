"""Turn raw documents into packed training sequences.

The stages run in order.  Each takes ``(spark, docs, source)`` and returns a
DataFrame that is stored and read again as the next stage's documents;
``source`` is the folder with the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import chosen_path, decontaminate, packing, pii, toxicity
from ledgerlens.llm.jobs import read
from ledgerlens.llm.storage import materialise, without

TOXIC_FROM = 0.5  # stricter than the label of a single text: of clean texts, half as many go


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose text is not toxic."""
    scores = toxicity.score_toxicity(docs, read(spark, source, "labels"), learn=F.lit(True))
    return without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; one row if its id repeats."""
    groups = materialise(chosen_path.near_duplicates(docs), "groups")
    kept = without(docs, groups.where("not kept"))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated).unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without benchmark items."""
    return without(docs, decontaminate.find_leaks(docs, read(spark, source, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    others = [c for c in docs.columns if c != "text"]
    found = pii.find_personal_data(docs.select("doc_id", "text", F.struct(*others).alias("row")), carry="row")
    masked = pii.mask(found, carry="row").select("row.*", "text")
    if "n_chars" in others:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token sequences ready for training, one row per piece of a document."""
    return packing.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``source``."""
    docs = read(spark, source, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source), name)
    return docs
