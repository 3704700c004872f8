"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    block_join, chosen_path, cover_tree, decontaminate, language, licenses, packing, pii, quality, suffix_dedup, toxicity)
from ledgerlens.operators import components

# Extra columns whose names clash with what operators compute.
SCHEMA = "doc_id long, text string, lang string, score string, spans string, id string"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "One"), (903, "One"), (None, "without an id at all here"),
       (904, "ß" * 5000), (905, "a b c d e " * 4000)]


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "s", "p", "q") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies, near copies at many distances, and a passage that many share."""
    rng = random.Random(4)
    rows, passage = [], " ".join(words(rng, 30))
    for i in range(25):
        base = words(rng, 60 + i)
        rows.append((len(rows), " ".join(base)))
        for edits in (0, 1, 2, 3, 6):
            changed = base.copy()
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((len(rows), " ".join(changed) + (f" {passage}" if edits == 6 else "")))
    return rows + ODD


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = {}
    for i, text in copies:
        w = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = roots(ids, links)
    found = chosen_path.near_duplicates(table(spark, copies)).collect()
    assert len(found) == len(copies)
    for row in found:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == expected.get(row["doc_id"])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_near_duplicates_among_thousands_of_nearly_similar_documents(spark):
    rng = random.Random(6)
    form = words(rng, 100)
    tails = [words(rng, 19, "abcdefghijklmnopqrst") for _ in range(3000)]
    for i in range(0, 60, 2):  # 0.77 alike, all others 0.72
        tails[i + 1][:4] = tails[i][:4]
    rows = [(i, " ".join(form + tail)) for i, tail in enumerate(tails)]
    found = {r["doc_id"]: r["component_id"] for r in chosen_path.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: i - i % 2 if i < 60 else i for i in range(3000)}


def test_block_links_join_what_all_links_join():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(50)]
    both = block_join.intersections(sets[:20], sets[20:])
    assert both.tolist() == [[len(np.intersect1d(a, b)) for b in sets[20:]] for a in sets[:20]]
    linked = both >= np.quantile(both, 0.95)
    chosen = block_join.joining(linked, np.arange(20), np.arange(20, 50))
    every = roots(range(50), [(i, j + 20) for i, j in np.argwhere(linked).tolist()])
    assert roots(range(50), [(i, j + 20) for i, j in chosen]) == every and len(chosen) == 50 - len(set(every.values()))


def test_repeated_passages_equal_brute_force(spark, copies):
    owner: dict[bytes, int] = {}
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in copies]
    for i, data in texts:
        for k in range(len(data) - 49):
            owner[data[k:k + 50]] = min(i, owner.get(data[k:k + 50], i))
    expected = []
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if owner[data[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        expected.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    found = suffix_dedup.remove_repeated_passages(table(spark, copies)).fillna({"doc_id": 2**63 - 1}).collect()
    assert sorted((*r[:5], bytes(r[5])) for r in found) == sorted(expected)


def test_large_groups_of_copies_are_dealt_over_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    rows = [(i, f"the same notice in every document {'x y z ' * 20}") for i in range(600)]
    rows += [(1000 + i, None if i % 2 else "") for i in range(900)]
    sharded = suffix_dedup._sharded(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert sum(sizes) == 1500 and max(sizes) < 800
    found = suffix_dedup.remove_repeated_passages(sharded.drop("shard"), with_text=False)
    assert found.where("n_removed < n_bytes").select("doc_id").collect() == [(0,)]


def test_deep_shallow_ranks_order_suffixes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1400] = data[:400]
    starts = np.arange(2900)
    strings = [data[s:s + 50].tobytes() for s in starts]
    place = {s: i for i, s in reversed(list(enumerate(sorted(strings))))}
    assert suffix_dedup.deep_shallow_ranks(data, starts, 50).tolist() == [place[s] for s in strings]


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 12))
    near = np.concatenate([base, base[:20] + rng.normal(size=(20, 12)) * 0.12, base[:10] * 3, base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 70 else 0) for i, v in enumerate(near)]
    odd = [(500, None, 1), (501, [0.0] * 12, 1), (502, [float("nan")] * 12, 1), (503, [None] * 12, 1),
           (504, near[0].tolist(), None), (505, [1.0, 2.0], 1), (506, [], 1)]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    np.fill_diagonal(linked, False)
    expected = roots(range(len(rows)), np.argwhere(linked).tolist())
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, unit string")
    found = {r["vec_id"]: r for r in cover_tree.near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum(), expected[i])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)


def test_packing_is_a_round_trip_with_little_padding(spark, copies):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = packing.load_encoder(file.read())
    rows = [(i, t) for i, t in copies if i not in (None, 903)]
    pieces = packing.pack_sequences(table(spark, rows)).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
    tokens = padding = 0
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0, *(p["length"] for p in held)])
        assert [p["offset"] for p in held] == ends[:-1].tolist() and ends[-1] <= 2048
        tokens += ends[-1]
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 2048 - ends[-1]
    assert padding < 0.03 * tokens
    for i, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4")
        assert ids[-1] == 1 and encoder.decode(ids[:-1].tolist()) == (text or "")


def test_personal_data_rules_and_learnt_forms(spark):
    # Addresses and numbers made up for this test.
    rows = [(1, "write a.b+c@mail.example.org_x@d.ee or call +1 (800) 555-0199 now"), (2, "at 10.0.0.255 and 10.0.0.256"),
            (3, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"), *ODD]
    found = pii.find_personal_data(table(spark, rows))
    rule = {r["doc_id"]: [(s["kind"], r["text"][s["start"]:s["end"]]) for s in r["spans"] if s["rule"]] for r in found.collect()}
    assert rule[1] == [("email", "a.b+c@mail.example.org"), ("email", "_x@d.ee"), ("phone", "+1 (800) 555-0199")]
    assert rule[2] == [("ip", "10.0.0.255")] and not any(rule[i] for i, _ in ODD)
    masked = {r["doc_id"]: r["text"] for r in pii.mask(found).collect()}
    assert masked[2].startswith("at <ip> and") and masked[900] is None and masked[901] == ""

    field = pii.train([f"mail user{i}@site{i}.example.org or +49 30 1234{i:04d} in {i}" for i in range(60)])
    base, added = pii.find_spans("reach me(at)other.example.org or 0049 30 99887766 today", field)
    assert base == [] and [pii.KINDS[k] for _, k, _ in added] == ["email", "phone"]


def test_plain_numbers_are_not_personal_data(spark):
    rows = [(1, "in 1999 there were 12345678 of 31 kinds"), (2, "chapter 7 " * 3000), *ODD]
    masked = {r["doc_id"]: r["text"] for r in pii.mask(pii.find_personal_data(table(spark, rows))).collect()}
    assert all(masked[i] == text for i, text in rows)


def test_personal_data_is_learnt_from_long_texts(spark):
    # Addresses and numbers made up for this test.
    book = " ".join(f"mail user{i}@site{i}.example.org or +49 30 1234{i:04d} in {i} " + "and so on " * 150 for i in range(60))
    parts = list(pii.stretches(book))
    assert sum(len(pii.rule_spans(p)) for p in parts) == 120 and max(map(len, parts)) < pii.LONG_TEXT + 2 * pii.AROUND + 50
    packed = "user@site.example.org " * 5000
    assert sum(len(pii.rule_spans(p)) for p in pii.stretches(packed)) == 5000
    found = pii.find_personal_data(table(spark, [(1, book), (2, "reach me(at)other.example.org in 1999")]))
    spans = {r["doc_id"]: [(s["kind"], s["rule"]) for s in r["spans"]] for r in found.collect()}
    assert spans[2] == [("email", False)]


def test_license_notices(spark):
    rows = [(1, "x y. " * 50 + "Released under the MIT license!"), (2, "released under the mitt license"),
            (3, licenses.NOTICES["MIT-text"].replace("obtaining", "getting") + " more"), (4, "license " * 900), *ODD]
    found = {(r["doc_id"], r["license"]): r for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert set(found) == {(1, "MIT"), (3, "MIT-text")} or set(found) == {(1, "MIT")}
    assert found[1, "MIT"]["first_word"] == 100 and found[1, "MIT"]["containment"] == 1


def test_every_license_notice_is_reported_as_itself(spark):
    names = list(licenses.NOTICES)
    rows = [(i, f"some words before. {licenses.NOTICES[name]}. And some after.") for i, name in enumerate(names)]
    rows += [(500, "All rights reserved."), (501, "all rights were reserved")]
    found = licenses.find_licenses(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["license"], r["containment"], r["first_word"]) for r in found) == [
        *((i, name, 1.0, 3) for i, name in enumerate(names)), (500, "All-rights-reserved", 1.0, 0)]


def test_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng, 25)) + ". " + " ".join(words(rng, 4)) + ".") for i in range(30)] + [(None, "x"), (77, " ")]
    filler = lambda n: " ".join(words(rng, n))
    rows = [(i, f"{filler(200 * (i % 3))} {items[i][1]} {filler(90)}") for i in range(10)] + [(50 + i, filler(300)) for i in range(10)]
    found = decontaminate.find_leaks(table(spark, rows + ODD), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(10)]


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(12)
    items = [(i, " ".join(words(rng, n)) + ". " + " ".join(words(rng, 6)) + ".") for i, n in enumerate((20, 140, 200, 300, 1500))]
    rows = [(10 * i + k, " ".join([*words(rng, before), text, *words(rng, 400)]))
            for i, text in items for k, before in enumerate((0, 45, 333))] + [(90, " ".join(words(rng, 4000)))]
    found = decontaminate.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(10 * i + k, i) for i in range(5) for k in range(3)]


def test_block_max_wand_returns_all_items_above_the_threshold():
    rng = random.Random(2)
    index = decontaminate.ItemIndex([(i, " ".join(rng.choices("abcdefghijklmnop", k=12))) for i in range(200)])
    for _ in range(30):
        terms = sorted(rng.sample(range(len(index.terms)), 7))
        scores = np.zeros(200)
        for t in terms:
            scores[index.ids[t]] += index.impacts[t]
        assert [i for i, _ in index.search(terms, 0.6)] == np.flatnonzero(scores >= 0.6).tolist()


def held_out(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(1)
    # "grumble" and "bluster" stand in for abuse; shouting stands in for poor quality.
    rows, labels = [], []
    for i in range(900):
        text, toxic, good = words(rng, 40), int(i % 4 == 0), int(i % 3 > 0)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["grumble", "bluster"])
        rows.append((i, " ".join(text) if good else " ".join(text).upper().replace(" ", "!! ")))
        labels.append((i, good, toxic))
    docs, marks = table(spark, rows + ODD), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != 2
    for found, column in ((quality.score_quality(docs, marks, learn), 1), (toxicity.score_toxicity(docs, marks, learn), 2)):
        scores = found.collect()
        assert len(scores) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in scores)
        test = [r for r in scores if r["doc_id"] is not None and r["doc_id"] < 900 and held_out(r["doc_id"], 4) == 2]
        assert np.mean([(r["score"] >= 0.3) == labels[r["doc_id"]][column] for r in test]) > 0.95
    assert toxicity.score_toxicity(docs, marks.limit(0), learn).where("score != 0").isEmpty()


def test_language_on_held_out_texts_and_its_gradients(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 30, ("abcdef", "ghijkl", "éüñøåæ")[i % 3])), f"l{i % 3}") for i in range(240)]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD] + [(910, "12 34", "l0")], "doc_id long, text string, lang string")
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != 2
    found = {r["doc_id"]: r for r in language.identify_language(docs, learn).collect()}
    test = [i for i in range(240) if held_out(i, 4) == 2]
    assert np.mean([found[i]["lang_pred"] == f"l{i % 3}" for i in test]) > 0.95
    assert all(found[i]["lang_pred"] == "und" for i in (900, 901, 902, 910))

    model = language.ByteGRU(["a", "b"])
    data, target = np.random.default_rng(1).integers(97, 105, (6, 4)), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(model.label(data)[:, np.arange(4), target].astype(float)).mean()
    for weights, slope in zip(model.parameters(), model.gradients(data, target), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = weights[at], 1e-2
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        assert abs((up - loss()) / (2 * step) - slope[at]) < 0.03 * abs(slope[at]) + 1e-4
        weights[at] = before


def test_operators_accept_empty_tables(spark):
    docs, none = table(spark, ODD).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    learn = F.lit(True)
    for found in (chosen_path.near_duplicates(docs), suffix_dedup.remove_repeated_passages(docs), packing.pack_sequences(docs),
                  pii.find_personal_data(docs), licenses.find_licenses(docs), quality.score_quality(docs, none, learn),
                  toxicity.score_toxicity(docs, none, learn), language.identify_language(docs, learn),
                  decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")),
                  cover_tree.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        # packing closes each document with a separator, so no document means no piece
        assert found.count() == 0
