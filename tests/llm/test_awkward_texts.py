"""Texts that once stopped or stalled a job, and samples of very large tables; all rows are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm import language, packing, pii, toxicity
from ledgerlens.llm.storage import hashed_share

AWKWARD = ["a" * 1_000_000, "-" * 1_000_000, "0" * 5000 + "1.2.3.4", "10.2.3.4²5", "@" * 300_000, " " * 1_000_000 + "x"]


def test_awkward_texts_are_searched_for_personal_data(spark):
    rows = [(i, t) for i, t in enumerate(AWKWARD)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
             .collect()}
    assert len(found) == len(rows)
    assert [(s.kind, s.start, s.end) for s in found[2] if s.rule] == [("ip", 0, 5007)]
    assert not found[0] and not found[5]


def test_awkward_texts_are_packed(spark):
    rows = [(i, t) for i, t in enumerate(AWKWARD)]
    pieces = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, text string"))
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("want")).collect()
    assert len(totals) == len(rows) and all(r.n == r.want for r in totals)


def by_plain_patterns(text):
    """The rules written as plain patterns, one search per kind."""
    digits = re.compile("[0-9]")
    found = [(m.start(), 0, m.end()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text):
        number = [int(d) for d in digits.findall(m[0])][::-1]
        doubled = sum(number[::2]) + sum(sum(divmod(2 * d, 10)) for d in number[1::2])
        if 14 <= len(number) <= 19 and doubled % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 10 <= len(digits.findall(m[0])) <= 15]
    return sorted(found)


def test_rules_equal_plain_patterns():
    rng = random.Random(4)
    bits = ["a", "b.c", "@", "@x.", "y", ".", "1", "23", "255", "256", "0", " ", "-", "+", "+4", "(", ")", "%", "é", "\n",
            "4111 1111 1111 1111", "10.0.0.1", "me@mail.example", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))
        assert pii.rule_spans(text) == by_plain_patterns(text), text


def test_a_tiny_share_still_finds_rows(spark):
    for rows, share, low, high in ((40_000_000, 9e-7, 10, 80), (4_000_000, 0.25, 990_000, 1_010_000)):
        assert low < spark.range(rows).where(hashed_share("id", share)).count() < high
    assert spark.range(1000).where(hashed_share("id", 1.0)).count() == 1000


def test_signs_and_fractions_are_no_letters(spark):
    rows = [(1, "½ ² 12", "en"), (2, "plain words of a text", "en"), (3, "", "en"), (4, None, None)]
    found = language.identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "en", 3: "und", 4: "und"}


def test_toxicity_learns_in_tasks(spark):
    """The dictionaries hold the marking word; a text with it scores higher."""
    rng = random.Random(2)
    rows = [(" ".join(f"word{rng.randint(0, 300)}" for _ in range(40)) + (" vilething" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, target int"))
    assert b"vilething" in model.toxic and b"vilething" not in model.ordinary
    scorer = model.open()
    assert scorer.score("word1 Vilething! word2") > 0.5 > scorer.score("word1 word2")
    assert toxicity.train(spark.createDataFrame(rows[1:3], "text string, target int")) is None
