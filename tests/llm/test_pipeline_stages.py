"""Each stage of the corpus pipeline on rows made up for the tests: what must go goes, everything else stays."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, label int"
ITEM = "Which of the northern rivers reaches the sea first after the long winter? The answer is the silver river of the hills."


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


def row(doc_id, text):
    """Columns named like those that the operators add must pass through unharmed."""
    return doc_id, text, "en", "web", None if text is None else len(text), 0.25, False, 7


ODD = [row(900, None), row(901, ""), row(902, " \n"), row(None, words(1)), row(None, None)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)] + [(900, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())


def expected(rows):
    return sorted((r[0] is None, r[0] or 0) for r in rows)


def test_toxic_texts_go(spark, source):
    rows = [row(i, words(i) + (" vilething" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    kept = corpus_pipeline.drop_toxic(spark, docs, source)
    assert kept.columns == docs.columns
    assert ids(kept) == expected([r for r in rows if r[0] % 4] + ODD)


def test_one_of_each_group_of_near_duplicates_stays(spark, source):
    rows = [row(i, words(i)) for i in range(20)]
    copies = [row(100 + i, words(i) + " tail") for i in range(5)] + [row(200, words(0)), rows[7]]
    docs = spark.createDataFrame(rows + copies + ODD, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, source)
    assert kept.columns == docs.columns
    assert ids(kept) == expected(rows + ODD)


def test_texts_with_benchmark_items_go(spark, source):
    rows = [row(i, words(i)) for i in range(20)]
    leaks = [row(50, f"{words(50)} {ITEM} {words(51)}"), row(51, ITEM)]
    docs = spark.createDataFrame(rows + leaks + rows[:1] + ODD, DOCS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, source)
    assert kept.columns == docs.columns
    assert ids(kept) == expected(rows + rows[:1] + ODD)


def test_personal_data_is_masked_and_nothing_else(spark, source):
    rows = [row(i, words(i)) for i in range(10)] + [row(20, "write to jo@mail.example now"), row(21, "at 10.1.2.3 today")]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    masked = corpus_pipeline.mask_personal_data(spark, docs, source)
    assert masked.columns == docs.columns and ids(masked) == expected(rows + ODD)
    texts = {r.doc_id: r for r in masked.where("doc_id is not null").collect()}
    assert "mail.example" not in texts[20].text and "10.1.2.3" not in texts[21].text
    assert all(texts[i].text == words(i) for i in range(10)) and texts[900].text in (None, "")
    assert all(r.n_chars == len(r.text) and (r.score, r.kept, r.label) == (0.25, False, 7) for r in texts.values() if r.text)


def test_every_document_is_packed(spark, source):
    docs = spark.createDataFrame([row(i, words(i)) for i in range(10)] + ODD, DOCS)
    packed = corpus_pipeline.pack(spark, docs, source)
    assert packed.where("start = 0").count() == 10 + len(ODD)


def test_stages_take_an_empty_table(spark, source):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0


def test_span_lists_and_counts_agree(spark, tmp_path):
    rows = [row(1, "jo@mail.example and 10.1.2.3"), row(2, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    listed = "email:0:15,ip:20:28"
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 0, 0)
    assert found[1].base_sha256 == spark.range(1).select(F.sha2(F.lit(listed), 256)).first()[0]
    assert found[1].spans == listed and found[2].spans == "" and found[2].n_email == 0
