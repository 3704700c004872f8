"""Vector codes, token records and the filter audit against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from itertools import permutations

import numpy as np
import pytest

from ledgerlens.llm import filter_audit, records, tokens, vector_codes
from ledgerlens.llm.tokens import TokenEncoder
from ledgerlens.session import fresh_folder

VECTORS = "label int, vec_id long, embedding array<float>, code string"
DOCS = "doc_id long, text string, lang string, failed int"


def coded_by_hand(rows, parts=8, entries=16, rounds=6):
    """Plain Python integers and no grid."""
    sound = [(i, label, [math.floor(4096 * x) for x in v]) for label, i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    sound.sort()
    width = len(sound[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for *_, v in sound]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut:
                members[nearest(p, c[p])[1]].append(c[p])
            new.append([[sum(x) // len(m) for x in zip(*m)] if m else old for m, old in zip(members, books[p])])
        books = new
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {}
    for (i, label, _), c in zip(sound, cut):
        best = [nearest(p, c[p]) for p in range(parts)]
        found[i] = (label, bytes(b for _, b in best), sum(d for d, _ in best))
    return found, digest


def test_vector_codes_equal_plain_integer_arithmetic(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    rows = [(int(i % 5) if i % 7 else None, i, [float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=32) / 5],
             "x") for i in range(400)]
    rows += [(1, 900 + i, list(rows[20][2]), "x") for i in range(30)]  # copies
    rows += [(1, -3, None, None), (1, -2, [0.5] * 31 + [None], None), (None, -1, [0.5] * 31 + [float("nan")], None),
             (2, 2000, [float("inf")] * 32, None), (2, 2001, [0.0] * 32, None), (2, 2002, [-0.0001] * 32, None)]
    want, digest = coded_by_hand(rows)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.label, bytes(r.code), r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {digest}
    for r in got:
        assert r.label_error == sum(e for label, _, e in want.values() if label == r.label)


def test_cells_never_exclude_the_nearest_entry():
    rng = np.random.default_rng(8)
    entries, parts = rng.integers(-3000, 3000, (16, 4)), rng.integers(-4000, 4000, (3000, 4))
    entries[9] = entries[2]  # a tie goes to the lower index
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    for bits in (1, 6, 9, 13):
        best, least = vector_codes.NearestEntry(entries, bits).assign(parts)
        assert (best == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_vector_codes_of_odd_tables(spark):
    empty = vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))
    assert empty.count() == 0 and "label_error" in empty.columns
    rows = [(None, 5, [1.0, 2.0, 3.0], None), (None, 5, [1.0, 2.0, 3.0], None), (1, None, [0.0] * 3, None),
            (1, 7, [1.0], None), (1, 8, [], None)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id is None, r.error, r.label_error) for r in got) == [(False, 0, 0)] * 2 + [(True, 0, 0)]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_give_the_ids_of_whole_texts(vocabulary):
    rng = np.random.default_rng(5)
    bits = ["a", "B", "'s", "'ll", "1", "23", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "​",
            "é", "!", "..", ",", ")", "<|endoftext|>", "中", "\U0001f600", "'"]
    texts = ["".join(rng.choice(bits, rng.integers(0, 14))) for _ in range(5000)] + [None]
    encoder = TokenEncoder(vocabulary)
    plain = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(p.ids, "<u2").tobytes() for p in plain]


def test_words_of_latin_letters_are_remembered_without_their_marks(vocabulary):
    letters = [chr(i) for i in range(0xc0, 0x250)]
    texts = [f"x {a}{b}n. \n{b}{a}*** {a}, {a}|{b}" for a, b in zip(letters, reversed(letters), strict=True)] + [" été! été."]
    encoder = TokenEncoder(vocabulary)
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(p.ids, "<u2").tobytes() for p in plain]
    assert " été" in encoder.known and " été!" not in encoder.known


def test_texts_are_cut_on_their_joined_bytes():
    texts = ["été, a  b", "", " x", "y.z\u3000\u00a0c ", "<|x|> n!"]
    data = "".join(texts).encode()
    places = np.cumsum([0, *(len(t.encode()) for t in texts)])[:-1]
    starts = tokens.piece_starts(np.frombuffer(data, np.uint8), places).tolist()
    assert [data[a:b].decode() for a, b in zip(starts, [*starts[1:], len(data)])] == [
        "été", ",", " a", "  b", " x", "y", ".z", "\u3000\u00a0c", " ", "<|x|>", " n", "!"]


def test_very_long_runs_are_encoded(vocabulary):
    encoder = TokenEncoder(vocabulary)
    spaces, letters = encoder.encode([" " * 1_000_000 + "x", "a" * 1_000_000])
    assert len(spaces) == 2_000_000 and len(letters) > 0
    assert all(len(p) <= 32 for p in encoder.known)


def test_a_full_memory_changes_no_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    texts = [f"word{i % 90} and{i % 7} x,y {i}" for i in range(500)]
    encoder = TokenEncoder(vocabulary)
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    got = [encoder.encode([t])[0] for t in texts]
    assert got == [np.array(p.ids, "<u2").tobytes() for p in plain] and len(encoder.known) < 40


def test_records_come_back_in_order_and_by_index(spark, vocabulary):
    texts = ["one two three", None, "", "three\n\ntwo  one", "<|endoftext|> x", "w " * 3000] * 30
    rows = [(i * 3 if i != 7 else None, t, "en", 1) for i, t in enumerate(texts)]
    path = fresh_folder(spark, "records")
    records.write_records(spark.createDataFrame(rows, DOCS).repartition(3), path, file_bytes=20_000)
    index = records.index_records(spark, path, fresh_folder(spark, "index"))
    assert index.select("file").distinct().count() > 3
    tokenizer, start = TokenEncoder(vocabulary).tokenizer, 0
    want = {}
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        want[doc] = (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in index.collect()} == {
        k: v[:3] for k, v in want.items()}
    some = records.fetch_records(spark, path, index.where("doc_id % 2 = 0 or doc_id is null")).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {k: v[3] for k, v in want.items() if k is None or k % 2 == 0}
    assert len(some) == len({r.doc_id for r in some})


def test_an_empty_table_gives_no_records(spark):
    path = fresh_folder(spark, "records")
    records.write_records(spark.createDataFrame([], DOCS), path)
    assert records.index_records(spark, path, fresh_folder(spark, "index")).count() == 0


def test_damaged_records_are_errors():
    good = records.frame(records.pack_payload(4, b"\1\0\2\0", 2)) + records.SEPARATOR
    assert [(a, n, d, i.tolist()) for a, n, d, i in records.read_frames(good)] == [(0, 32, 4, [1, 2])]
    for at in range(len(good)):
        broken = good[:at] + bytes([good[at] ^ 4]) + good[at + 1:]
        with pytest.raises(ValueError):
            list(records.read_frames(broken))
    with pytest.raises(ValueError):
        list(records.read_frames(good[:-3]))


def audited_by_hand(rows, labels):
    known = [row for row in labels if row[0] is not None]
    good, toxic = {d for d, q, _ in known if q == 1}, {d for d, _, t in known if t == 1}
    fails = []
    for doc, text, lang, _ in rows:
        text = text or ""
        words = text.encode().split()
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any((t or "") == text and d is not None and (doc is None or d < doc) for d, t, *_ in rows)}
        fails.append((lang or "", doc, {f for f, bad in failed.items() if bad}))
    result, shapley = {}, {}
    for part in {p for p, *_ in fails}:
        for order in permutations("ABCDE"):
            left = [(d, f) for p, d, f in fails if p == part]
            for step, name in enumerate(order, 1):
                hit = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                failing = [f for p, _, f in fails if p == part and name in f]
                result[part, "".join(order), step] = (
                    len(left), len(hit), len(failing) - len(hit), sum(f == {name} for f in failing),
                    sum(d in good for d, _ in hit), sum(d in toxic for d, _ in hit))
                shapley[part, name] = shapley.get((part, name), 0) + len(hit)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_filter_audit_equals_running_every_order(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(150):
        words = [f"w{rng.integers(0, rng.choice([60, 400]))}" for _ in range(rng.choice([5, 220, 260]))]
        text = " ".join(words) + rng.choice(["", " #", " |", "\xa0x", " " + "LOUD" * 30])
        rows.append((i, text, rng.choice(["en", "de"]), 3))
    rows += [(200 + i, rows[i % 4][1], "en", 3) for i in range(40)]  # copies
    rows += [(300, None, None, 0), (301, "", "", 0), (None, "", "de", 0), (None, "own words", "de", 0),
             (None, "own words", "de", 0), (5, "second text of an id", "fr", 0), (5, "second text of an id", "fr", 0)]
    rows = [(d, t, None if lang is None else str(lang), x) for d, t, lang, x in rows]
    labels = [(i, int(i % 2), int(i % 5 == 0)) for i in range(0, 240, 3)] + [(301, None, 1), (None, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS).repartition(4),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == audited_by_hand(rows, labels)
    assert len(got) == 4 * 600


def test_filter_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
