"""Personal data in texts: exact rules, extended by a semi-Markov conditional random field.

Rules find e-mail addresses, IP addresses, card and phone numbers in their
standard forms.  The field then reads the stretches of text that hold digits
or an at sign.  It scores whole candidate spans by features of the span, and a
dynamic program over spans of bounded length chooses boundaries and kinds
together.  It learns from the rules' own finds, written in other ways, and so
adds forms that the rules miss; what the rules found always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerlens.llm.storage import prepare_session

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6  # tokens of a span
LONG_TEXT = 20_000  # characters from which a text is learnt from in parts
AROUND = 500  # characters kept on each side of a find in a long text
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
_HINT = re.compile(r"[0-9@]|\((?:at|AT)\)")
# Tried only where a run of these characters starts, so that long runs without a digit take linear time.
_TOKEN = re.compile(r"(?<![A-Za-z0-9@.+()_-])[A-Za-z0-9@.+()_-]*(?:[0-9@]|\((?:at|AT)\))[A-Za-z0-9@.+()_-]*")

Span = tuple[int, int, int]  # start, position in KINDS, end


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass their test."""
    found: list[Span] = []
    end = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, 0, end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens with digits or an at sign, at most two characters apart."""
    run: list[tuple[int, int]] = []
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while end > start + 1 and text[end - 1] in ".-_(+":
            end -= 1
        while start < end - 1 and text[start] in ".-_)":
            start += 1
        if run and start - run[-1][1] > 2:
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def span_features(span: str, tokens: int) -> np.ndarray:
    """What a whole candidate span looks like."""
    digits = _DIGITS.sub("", span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    at = "@" in span or "(at)" in span.lower()
    parts = span.split(".")
    return np.array([
        1, tokens == 1, tokens > 1, at, at and "." in span.rpartition("at)" if "@" not in span else "@")[2],
        letters == 0, letters > 0 and not at, n == 0, 0 < n < 8, 8 <= n < 10, 10 <= n <= 13, 14 <= n <= 19, n > 19,
        14 <= n <= 19 and letters == 0 and luhn(digits), span.startswith("+"), span.startswith("00"),
        len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts), "(" in span and not at,
        len(span) > 40], float)


N_FEATURES = 19


class SpanField:
    """Weights per span feature and kind; the last kind is "nothing" and covers one token at a time."""

    def __init__(self) -> None:
        self.weights = np.zeros((N_FEATURES, len(KINDS) + 1))

    def candidates(self, text: str, run: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
        spans = [(i, j) for j in range(1, len(run) + 1) for i in range(max(0, j - LONGEST), j)]
        return spans, np.array([span_features(text[run[i][0]:run[j - 1][1]], j - i) for i, j in spans])

    def scores(self, spans: list[tuple[int, int]], features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        scores[[j - i > 1 for i, j in spans], -1] = -1e9
        return scores

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The best division of a run into spans of at most ``LONGEST`` tokens and their kinds."""
        spans, features = self.candidates(text, run)
        scores = self.scores(spans, features)
        kinds, most = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        best, back = [0.0] + [-np.inf] * len(run), [(0, 0)] * (len(run) + 1)
        for (i, j), kind, score in zip(spans, kinds, most, strict=True):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, kind)
        found, j = [], len(run)
        while j:
            i, kind = back[j]
            if kind < len(KINDS):
                found.append((run[i][0], kind, run[j - 1][1]))
            j = i
        return found[::-1]

    def gradient(self, spans: list[tuple[int, int]], features: np.ndarray, n: int, truth: dict) -> np.ndarray:
        """Observed minus expected features, by the forward and backward sums over all divisions."""
        scores = self.scores(spans, features)
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for (i, j), s in zip(spans, total.tolist(), strict=True):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j), s in sorted(zip(spans, total.tolist(), strict=True), key=lambda x: -x[0][0]):
            behind[i] = np.logaddexp(behind[i], behind[j] + s)
        i, j = np.array(spans).T
        expected = np.exp(scores + (ahead[i] + behind[j] - ahead[n])[:, None])
        observed = np.zeros_like(expected)
        for k, span in enumerate(spans):
            if span in truth:
                observed[k, truth[span]] = 1
        return features.T @ (observed - expected)


def _rewritten(text: str, kind: int, turn: int) -> str:
    """A found entity in another common spelling."""
    if kind == 0:
        return text.replace("@", ("@", "(at)", " (at) ")[turn % 3])
    if kind == 2:
        digits = _DIGITS.sub("", text)
        return (text, ".".join(digits[i:i + 4] for i in range(0, len(digits), 4)))[turn % 2]
    return text if kind == 1 else (text, "00" + text[1:])[turn % 2]


def train(texts: list[str], rounds: int = 60) -> SpanField | None:
    """Fit the field to runs labelled by the rules, with entities rewritten in turns; none if the rules find nothing."""
    examples = []
    for turn, text in enumerate(texts):
        spans, pieces, last, truth = rule_spans(text), [], 0, []
        for start, kind, end in spans:
            if start >= last:
                pieces += [text[last:start], _rewritten(text[start:end], kind, turn)]
                at = sum(map(len, pieces[:-1]))
                truth.append((at, at + len(pieces[-1]), kind))
                last = end
        text = "".join([*pieces, text[last:]])
        for run in regions(text):
            run = run[:40]
            labels, covered = {}, set()
            for start, end, kind in truth:
                inside = [k for k, (s, e) in enumerate(run) if s >= start and e <= end]
                if inside and run[inside[0]][0] == start and run[inside[-1]][1] == end and len(inside) <= LONGEST:
                    labels[inside[0], inside[-1] + 1] = kind
                    covered |= set(inside)
            labels |= {(k, k + 1): len(KINDS) for k in range(len(run)) if k not in covered}
            examples.append((*SpanField().candidates(text, run), len(run), labels))
    if all(kind == len(KINDS) for *_, labels in examples for kind in labels.values()):
        return None
    field, size = SpanField(), np.full((N_FEATURES, len(KINDS) + 1), 1e-8)
    for _ in range(rounds):
        slope = sum(field.gradient(*e) for e in examples) / len(examples) - 0.001 * field.weights
        size += slope**2
        field.weights += 0.5 * slope / np.sqrt(size)
    return field


def stretches(text: str) -> Iterator[str]:
    """Parts of a long text around what the rules find; every find lies whole in one of them."""
    start = end = reach = 0
    for first, _, last in rule_spans(text):
        if end and (first - AROUND > end or (first >= reach and reach - start > LONG_TEXT)):
            yield text[start:min(end, first)]
            start = end = 0
        if not end:
            start = max(first - AROUND, reach)
        reach = max(reach, last)
        end = reach + AROUND
    if end:
        yield text[start:end]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column("text").to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(list(stretches(text)), pa.string())], names=["text"])


def find_spans(text: str | None, field: SpanField | None) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those that the field adds outside of them."""
    if not text or not _HINT.search(text):
        return [], []
    base = rule_spans(text)
    if field is None:
        return base, []
    taken = iter([*base, (len(text) + 1, 0, len(text) + 1)])
    added, current = [], next(taken)
    reach = 0
    for run in regions(text):
        for span in field.decode(text, run):
            while current[0] < span[2]:
                reach, current = max(reach, current[2]), next(taken)
            if reach <= span[0]:
                added.append(span)
    return base, added


def _scan(batches: Iterator[pa.RecordBatch], field: SpanField | None) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("rule", pa.bool_())]))
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            base, added = find_spans(text, field)
            both = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
            rows.append([{"start": s, "kind": KINDS[k], "end": e, "rule": rule} for s, k, e, rule in both])
        yield batch.append_column("spans", pa.array(rows, kind))


def find_personal_data(docs: DataFrame, sample_rows: int = 400, carry: str | None = None) -> DataFrame:
    """Personal data of every whole text: ``doc_id``, ``text`` and ``spans``, one row per input row.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (email, ip, card or phone) and ``rule`` (found by a rule, not by the
    field).  They are in order of start, then kind.  The field is fitted on
    ``sample_rows`` texts that look like they hold personal data, the first by
    a hash of the text, and on stretches of a quarter as many other texts with
    digits; if the rules find nothing in them, it adds nothing.
    Long texts are learnt from in stretches around what the rules find.

    ``carry`` names one more column to pass through.  A null or empty text
    has no spans.  Repeated rows and rows without a
    doc_id are treated like any other.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *([carry] if carry else []))
    hinted = F.col("text").rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]{4}[ -]?[0-9]{4}")
    size, texts = F.length("text"), docs.select("text")
    known = texts.where((size < LONG_TEXT) & hinted).unionAll(
        texts.where((size >= LONG_TEXT) & hinted).mapInArrow(_stretches, "text string"))
    ordinary = texts.where(~hinted & F.col("text").rlike("[0-9@]")).select(
        F.regexp_extract("text", r"(?s)[0-9@].{0,800}", 0).alias("text"))
    learnt = [part.orderBy(F.xxhash64("text"), "text").limit(rows).toArrow().column("text").to_pylist()
              for part, rows in ((known, sample_rows), (ordinary, sample_rows // 4))]
    field = train([text for part in learnt for text in part])
    spans = ArrayType(StructType.fromDDL("start int, kind string, end int, rule boolean"))
    return docs.mapInArrow(lambda it: _scan(it, field), StructType([*docs.schema.fields, StructField("spans", spans)]))


def mask(found: DataFrame, carry: str | None = None) -> DataFrame:
    """``doc_id``, the column ``carry`` if named, and ``text`` with every span replaced by its kind in angle brackets."""
    whole = F.col("text")
    steps = F.aggregate(
        "spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s.start >= acc.at, F.concat(acc.done, F.substring(whole, acc.at + 1, s.start - acc.at),
                                               F.lit("<"), s.kind, F.lit(">"))).otherwise(acc.done).alias("done"),
            F.greatest(acc.at, s.end).alias("at")),
        lambda acc: F.concat(acc.done, F.substring(whole, acc.at + 1, F.length(whole))))
    return found.select("doc_id", *([carry] if carry else []), F.when(F.size("spans") > 0, steps).otherwise(whole).alias("text"))
