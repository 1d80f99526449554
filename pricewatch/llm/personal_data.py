"""Find personal data: strict patterns, and looser candidates that boosted trees select.

Strict patterns with their checks always count. High-recall generators also propose number
groups and spelled-out addresses in any writing. Trees score these by format and context,
having learnt from all texts which candidates strict patterns confirm; the marks that define a
strict pattern are not among the features, so the same data in another writing scores alike.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.boosting import BoostedTrees, feature_rows
from pricewatch.session import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
#: Share of selected candidates that strict patterns must confirm on the held-back half.
PRECISION = 0.95
#: Thresholds that are tried, at equal distances from 0 to 1; a power of two, so that they are exact.
THRESHOLDS = 1 << 12
#: Examples that a task hands on at once.
EXAMPLES = 20_000
#: Place of the card checksum among the features.
LUHN = 8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}")
_GROUP = re.compile(r"[0-9]+")
_AT = re.compile(r" ?[(\[] ?at ?[)\]] ?| at |@")
_DOTTED = re.compile(r"[A-Za-z0-9-]+(?:(?: ?[(\[] ?dot ?[)\]] ?| dot |\.)[A-Za-z0-9-]+)+")
_CONTEXT = [re.compile(p) for p in (r"phone|tel|call|fax|mobile", r"card|visa|credit|pay", r"\bip\b|host|server|address",
                                    r"mail|contact|write|reach", r"\b(?:no|id|ref|order|item|isbn)\b")]

Span = tuple[int, int, str]  # start, end, kind


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses. Found from their sign, as scanning every word would be slow."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield start, free, "email"
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find and their checks confirm, by start, then kind."""
    spans = list(_emails(text))
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                                   for p in m[0].split("."))]
    spans += [(*m.span(), "card") for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def overlapping(spans: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """Those of sorted spans, none of which overlap each other, that overlap a range."""
    at = bisect_right(spans, start, key=lambda span: span[1])
    while at < len(spans) and spans[at][0] < end:
        yield spans[at]
        at += 1


def joined(spans: list[Span]) -> list[tuple[int, int]]:
    """The ranges that spans cover, as spans apart from each other; takes them by start."""
    out: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _number_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Spans of 7 to 19 digits over neighbouring groups of a run, which may hold several numbers; longer ones first."""
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    for i, (a, _) in enumerate(groups):
        a -= a > start and text[a - 1] in "+("
        digits, ends = 0, []
        for b, e in groups[i:i + 19]:
            digits += e - b
            if digits > 19:
                break
            if digits > 6:
                ends.append((e, digits))
        for e, digits in reversed(ends):
            yield a, e, "ip" if digits <= 12 and text.count(".", a, e) == 3 else "card" if digits > 11 else "phone"
            if 12 <= digits <= 15:
                yield a, e, "phone"


def candidates(text: str) -> list[Span]:
    """High-recall proposals, which may overlap: number groups and addresses in any writing."""
    found = [span for m in _NUMBER.finditer(text) for span in _number_spans(text, *m.span())]
    for m in _AT.finditer(text):
        local = text[max(0, m.start() - 64):m.start()]
        start = m.start() - len(local) + len(local.rstrip(_LOCAL))
        domain = _DOTTED.match(text, m.end())
        if start < m.start() and domain:
            found.append((start, domain.end(), "email"))
    return found


def features(text: str, span: Span) -> list[int]:
    """Format and context of a candidate, as integers from 0 to 15."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - 24):start].lower(), text[end:end + 1]
    digits = _digits(own)
    groups = re.findall(r"[0-9]+", own)
    values = [KINDS.index(kind), len(digits) - 4, len(groups), max(map(len, groups), default=0), own.count("-"),
              own.count("."), own.count(" "), int("(" in own), int(luhn(digits)), int(own[:1] == "0"),
              int(all(len(g) <= 3 for g in groups)), int(before[-1:].isalnum()), int(after.isalnum()), (end - start) // 4]
    return [min(15, max(0, v)) for v in values] + [int(bool(p.search(before))) for p in _CONTEXT]


def confirmed(text: str, span: Span, strict: dict[str, list[tuple[int, int]]]) -> bool | None:
    """Whether strict patterns confirm a candidate; None if it may be a phone number's local part.

    Of a number only the whole counts, so that the trees learn where numbers start and end. A
    phone number is also whole without its country code.
    """
    same = list(overlapping(strict[span[2]], span[0], span[1]))
    if span[2] == "email" or span[:2] in same:
        return bool(same)
    left_out = [text[s:span[0]] for s, e in same if span[2] == "phone" and s < span[0] and e == span[1]]
    return (len(_GROUP.findall(left_out[0])) == 1 or None) if left_out else False


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of texts (columns: held, text) with their features, and whether strict patterns confirm them."""
    rows, labels, sides = [], [], []

    def listed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sides, pa.bool_()), pa.array(rows, pa.list_(pa.int8())),
                                           pa.array(labels, pa.bool_())], ["held", "features", "label"])

    for batch in batches:
        for held, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            found = strict_spans(text)
            strict = {kind: [(s, e) for s, e, k in found if k == kind] for kind in KINDS}
            for span in candidates(text):
                if (label := confirmed(text, span, strict)) is None:
                    continue
                rows.append(features(text, span))
                labels.append(label)
                if label and span[2] == "card":  # with a digit mistaken it would be none
                    rows.append([0 if i == LUHN else v for i, v in enumerate(rows[-1])])
                    labels.append(False)
                sides += [held] * (len(rows) - len(sides))
                if len(rows) >= EXAMPLES:
                    yield listed()
                    rows, labels, sides = [], [], []
    yield listed()


def _least_chance(held: DataFrame, trees: BoostedTrees) -> float | None:
    """The lowest threshold above which enough of all held-back examples are confirmed."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = (trees.predict(feature_rows(batch.column(0))) * THRESHOLDS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(place), *batch.columns[1:]], ["place", "label", "n"])

    right = F.sum(F.when(F.col("label"), F.col("n")).otherwise(0))
    found = (held.select("features", "label", "n").mapInArrow(placed, "place int, label boolean, n long")
             .groupBy("place").agg(right, F.sum("n")).collect())
    place, right, n = np.array(sorted(found, reverse=True), np.int64).reshape(-1, 3).T
    precise = np.flatnonzero(np.cumsum(right) >= PRECISION * np.cumsum(n))
    return float(place[precise[-1]]) / THRESHOLDS if len(precise) else None


def fit_selector(docs: DataFrame, text_column: str = "text"):
    """Trees and the threshold at which they are precise enough; None without examples.

    All candidates of all texts are examples: those of one half of the texts train the trees,
    those of the other set the threshold. Copies of a text are in the same half.
    """
    text = F.coalesce(text_column, F.lit(""))
    held = F.pmod(F.xxhash64(text), F.lit(2)) == 1
    examples = materialize(docs.select(held.alias("held"), text.alias("text"))
                           .mapInArrow(_examples, "held boolean, features array<tinyint>, label boolean")
                           .groupBy("held", "features", "label").agg(F.count("*").alias("n")), "personal-data-examples")
    training = examples.where("not held")
    right, n = training.agg(F.sum(F.when(F.col("label"), F.col("n")).otherwise(0)), F.sum("n")).first()
    if not right or right == n:
        return None
    trees = BoostedTrees().fit_table(training, right / n)
    least = _least_chance(examples.where("held"), trees)
    return None if least is None else (trees, max(0.5, least))


def personal_data(docs: DataFrame, selector=None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """List the spans of personal data in every text.

    Returns one row per input row: the id and ``spans`` (kind, start, end in code points,
    end exclusive, and ``strict``: found by a strict pattern), by start, then kind. Other
    input columns are not returned, so none can clash. Spans that the trees add never
    overlap strict ones or each other. Null and empty texts have none; repeated rows are
    judged alike; a null id keeps its row; an empty table gives an empty one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            strict = [strict_spans(t) for t in texts]
            taken = [joined(spans) for spans in strict]
            added: list[list[Span]] = [[] for _ in texts]
            loose = [(i, c) for i, t in enumerate(texts) for c in candidates(t)
                     if not any(overlapping(taken[i], c[0], c[1]))] if selector else []
            if loose:
                trees, least = selector
                chance = trees.predict(np.array([features(texts[i], c) for i, c in loose]))
                for k in np.argsort(-chance, kind="stable").tolist():
                    i, c = loose[k]
                    if chance[k] >= least and not any(overlapping(taken[i], c[0], c[1])):
                        added[i].append(c)
                        insort(taken[i], c[:2])
            out = [sorted([(s, KINDS.index(k), e, True) for s, e, k in a] + [(s, KINDS.index(k), e, False) for s, e, k in b])
                   for a, b in zip(strict, added)]
            yield pa.RecordBatch.from_pylist(
                [{"id": i, "spans": [{"kind": KINDS[k], "start": s, "end": e, "strict": own} for s, k, e, own in row]}
                 for i, row in zip(batch.column(0).to_pylist(), out)], pa.schema([("id", pa.int64()), ("spans", pa.list_(
                     pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])))]))

    return (docs.select(F.col(id_column).cast("long"), text_column)
            .mapInArrow(find, "id long, spans array<struct<kind:string,start:long,end:long,strict:boolean>>")
            .withColumnRenamed("id", id_column))


def document_personal_data(spark, folder: str) -> DataFrame:
    """Per document: personal data by kind, and all spans with those that the trees add."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data(docs, fit_selector(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
