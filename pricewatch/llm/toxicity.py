"""Score the severity of toxic text with cumulative-link ordinal regression.

Grades are ordered (0 clean, then ever more severe). One set of word weights serves all of
them: the chance of grade k or worse is a logistic function of the text's weight less a
threshold that rises with k. The expected grade is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.blocks import PrefixHash, blocks, byte_tokens, words
from pricewatch.llm.samples import sampled_rows
from pricewatch.session import materialize, read_table

#: Rows and word features that the model is fitted on at most.
FIT_ROWS, FEATURES = 20_000, 4_000
LEAST_ROWS, LEAST_Z = 8, 4.0  # of a feature: rows that have it, standard errors from chance
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
STEPS, RATE, PENALTY = 400, 0.1, 1e-3

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_GAP = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word and word beginning, in blocks.

    Words are runs of digits and letters, A-Z in lower case. Beginnings catch compounds
    and inflected forms that are too rare to tell anything as words.
    """
    for row, _, data, offsets in blocks(column):
        data = _LOWER[data]
        start, end, first = words(data, offsets, _GAP)
        owner = np.repeat(np.arange(row, row + len(first) - 1), np.diff(first))
        prefix = PrefixHash(byte_tokens(data))
        rows, hashes = [owner], [prefix.of(start, end)]
        for size in BEGINNINGS:
            longer = end - start > size
            rows.append(owner[longer])
            hashes.append(prefix.of(start[longer], start[longer] + size) ^ np.uint64(size))
        yield np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, hashes in _features(batch.column(0)):
            pairs = np.unique(np.stack([rows, hashes]), axis=1)
            cuts = np.flatnonzero(np.diff(pairs[0], prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(pairs[0][cuts])),
                 pa.ListArray.from_arrays(pa.array(np.append(cuts, pairs.shape[1]), pa.int32()), pa.array(pairs[1]))],
                ["grade", "words"])


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the rising thresholds of the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, weight: np.ndarray) -> np.ndarray:
        """Chance of each grade or worse, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - weight[:, None], -30, 30)))

    def weigh(self, column: pa.Array) -> np.ndarray:
        total = np.zeros(len(column))
        if len(self.features):
            for rows, hashes in _features(column):
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                hit = self.features[at] == hashes
                found = np.unique(np.stack([rows[hit], at[hit]]), axis=1)
                np.add.at(total, found[0], self.weights[found[1]])
        return total


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int,
                steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent with momentum scaling, from sparse ones."""
    top = int(grades.max(initial=0)) or 1
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, top + 1)])
    share = np.clip(share, 1e-3, 1 - 1e-3)
    first = np.log((1 - share) / share)
    # Thresholds are the first one and positive gaps, so they cannot cross.
    values = np.concatenate([np.zeros(features), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[features + 1:])
        thresholds = values[features] + np.concatenate([[0], np.cumsum(gaps)])
        weight = np.bincount(rows, values[columns], len(grades))
        chance = 1 / (1 + np.exp(np.clip(thresholds - weight[:, None], -30, 30)))
        # P(grade = k) is the difference of neighbouring chances.
        edge = np.concatenate([np.ones((len(grades), 1)), chance, np.zeros((len(grades), 1))], axis=1)
        own = np.maximum(edge[np.arange(len(grades)), grades] - edge[np.arange(len(grades)), grades + 1], 1e-9)
        slope = chance * (1 - chance) / own[:, None]
        pull = slope * (np.arange(1, top + 1) == grades[:, None]) - slope * (np.arange(1, top + 1) == grades[:, None] + 1)
        to_threshold = -pull.mean(axis=0)
        gradient = np.concatenate([
            np.bincount(columns, pull.sum(axis=1)[rows], features) / len(grades) - PENALTY * values[:features],
            [to_threshold.sum()], to_threshold[::-1].cumsum()[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values += RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:features], values[features] + np.concatenate([[0], np.cumsum(np.exp(values[features + 1:]))])


def fit_severity(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 fit_rows: int = FIT_ROWS, most_features: int = FEATURES) -> SeverityModel:
    """Fit on at most ``fit_rows`` graded documents; ``grades`` has the id and ``grade``.

    Only words that toxic and clean rows use unequally, beyond chance, become features, the
    most telling ``most_features`` of them. If all toxic rows have one grade, those with more
    such words than most are graded 2, so severity is the amount of toxic words, not their share.
    """
    known = grades.where("grade is not null").select(F.col(id_column).alias("id"), F.col("grade").cast("int"))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = materialize(sampled_rows(texts, known, "id", fit_rows).select("text", "grade")
                         .mapInArrow(_distinct_features, "grade int, words array<long>"), "graded-words")
    total, bad = sample.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    if not bad or bad == total:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([30.0 if not bad else -30.0]))
    share = bad / total
    spread = F.sqrt(F.col("n") * share * (1 - share))
    telling = (sample.select(F.explode("words").alias("word"), "grade").groupBy("word")
               .agg(F.count("*").alias("n"), F.count_if(F.col("grade") > 0).alias("bad"))
               .withColumn("z", (F.col("bad") - F.col("n") * share) / spread)
               .where((F.col("n") >= LEAST_ROWS) & (F.abs("z") >= LEAST_Z))
               .orderBy(F.abs("z").desc(), "word").limit(most_features).select("word", "z").collect())
    telling.sort()
    features = np.array([r.word for r in telling], np.int64)
    toxic = np.array([r.z > 0 for r in telling], bool)
    chosen = F.array(*map(F.lit, features.tolist())).cast("array<long>")
    rows = sample.select("grade", F.array_intersect("words", chosen).alias("words")).toArrow()
    grade = rows.column("grade").to_numpy().copy()
    lists = rows.column("words").combine_chunks()
    row = np.repeat(np.arange(len(grade)), np.diff(lists.offsets.to_numpy()))
    column = np.searchsorted(features, lists.values.to_numpy())
    if grade.max() == 1:
        evidence = np.bincount(row[toxic[column]], minlength=len(grade))
        grade[(grade == 1) & (evidence > np.median(evidence[grade == 1]))] = 2
    return SeverityModel(features, *fit_ordinal(row, column, grade, len(features)))


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (grade 1 or worse is the likelier).

    Columns of these names are replaced. Null and empty texts have the severity of a text
    without any telling word; every row keeps its place, repeated or not. Very long texts are
    read whole, in blocks. An empty table gives an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.chances(model.weigh(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance.sum(axis=1)), pa.array(chance[:, 0] >= 0.5)],
                                             [*batch.schema.names, "severity", "toxic"])

    kept = docs.drop("severity", "toxic")
    schema = kept.withColumns({"severity": F.lit(0.0), "toxic": F.lit(True)}).schema
    return kept.mapInArrow(score, schema)


def graded_labels(spark, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))


def document_severity(spark, folder: str) -> DataFrame:
    """Per document: expected severity of its toxicity, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_severity(docs, fit_severity(docs, graded_labels(spark, folder))).drop("text")
