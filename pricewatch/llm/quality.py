"""Score text quality: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn a Gaussian kernel into a linear model. Tasks sum its normal
equations over their rows, so only matrices of fixed size reach the driver. Isotonic
regression on out-of-fold scores turns them into chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.blocks import PrefixHash, blocks, byte_tokens, words
from pricewatch.session import materialize, read_table

WAVES, WIDTH, PENALTY = 256, 4.0, 1.0
#: Tasks that sum normal equations, and score bins for the calibration.
FIT_TASKS, BINS = 16, 2048

_BYTES = np.arange(256)
_KINDS = np.select(  # lower case, upper case, digit, blank, line end, common mark, other mark, beyond ASCII
    [(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
     (_BYTES == 32) | (_BYTES == 9), (_BYTES == 10) | (_BYTES == 13), np.isin(_BYTES, list(b".,;:'\"()?-")), _BYTES < 128],
    range(7), 7)
_LINE_END = _BYTES == 10
STATISTICS = 16


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of distinct values among each document's hashes."""
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((hashes, doc))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[1:] != doc[:-1])
    return (np.bincount(doc[new], minlength=len(count)) + 1) / (count + 1)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics per text: make-up of its characters, words, runs and lines."""
    parts = [np.zeros((0, STATISTICS))]
    for _, _, data, offsets in blocks(column):
        rows, size = len(offsets) - 1, np.diff(offsets)
        doc = np.repeat(np.arange(rows) * 8, size)
        kinds = np.bincount(doc + _KINDS[data], minlength=8 * rows).reshape(rows, 8) / (size[:, None] + 1)
        prefix = PrefixHash(byte_tokens(data))
        start, end, first = words(data, offsets)
        count = np.diff(first)
        owner = np.repeat(np.arange(rows), count)
        length = np.bincount(owner, end - start, rows) / (count + 1)
        short = np.bincount(owner, end - start <= 3, rows) / (count + 1)
        hashes = prefix.of(start, end)
        runs = np.where(owner[:-2] == owner[2:], prefix.of(start[:-2], end[2:]), hashes[:-2]) if len(start) > 2 else hashes[:0]
        runs = np.concatenate([runs, hashes[len(runs):]])
        a, b, lines = words(data, offsets, _LINE_END)
        parts.append(np.column_stack([
            np.sqrt(kinds), np.log1p(size), np.log1p(count), length, short, _distinct(hashes, first),
            _distinct(runs, first), _distinct(prefix.of(a, b), lines), np.log1p(size / (np.diff(lines) + 1))]))
    return np.concatenate(parts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = statistics(batch.column(1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), STATISTICS).cast(pa.list_(pa.float32()))],
            ["id", "stats"])


class WaveMap:
    """Fixed random waves over standardised statistics, plus a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(0)
        self.mean, self.spread = mean, spread
        self.wave = rng.normal(0, 1 / WIDTH, (len(mean), WAVES))
        self.phase = rng.uniform(0, 2 * np.pi, WAVES)

    def __call__(self, stats: pa.Array) -> np.ndarray:
        x = stats.flatten().to_numpy().reshape(-1, len(self.mean))
        x = np.clip((x - self.mean) / self.spread, -5, 5)
        return np.column_stack([np.cos(x @ self.wave + self.phase) * np.sqrt(2 / WAVES), np.ones(len(x))])


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step values for sorted scores: neighbours that would fall are pooled."""
    pools: list[list[float]] = []
    for score, label, weight in zip(scores, labels, weights):
        pools.append([score * weight, label * weight, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools).reshape(-1, 3)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _equations(waves: WaveMap):
    """Each task's sums of features by features and label, apart for both halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, WAVES + 1, WAVES + 2))
        for batch in batches:
            z, label, half = waves(batch.column(0)), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for k in range(2):
                own = z[half == k]
                sums[k] += own.T @ np.column_stack([own, label[half == k]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by what marks labelled ones; labels has the id and ``label`` (0/1).

    Returns one row per input row: the id and ``score``, the chance of label 1. Other input
    columns are not returned, so none can clash. Null and empty texts are scored like any
    others; null labels are ignored; without labels of both kinds every score is their mean,
    or 0.5 if there are none; an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    stats = materialize(texts.mapInArrow(_measure, "id long, stats array<float>"), "text-statistics")
    known = labels.where("label is not null").select(F.col(id_column).alias("id"), F.col("label").cast("double"))
    half = F.pmod(F.xxhash64("id"), F.lit(2)).cast("int")
    known = stats.join(known, "id").select("stats", "label", half.alias("half"))
    each = [F.get("stats", F.lit(k)) for k in range(STATISTICS)]
    first = known.agg(F.avg("label"), F.min("label"), F.max("label"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if first[1] == first[2]:
        return stats.select(F.col("id").alias(id_column), F.lit(0.5 if first[0] is None else first[0]).alias("score"))
    waves = WaveMap(np.array(first[3:3 + STATISTICS], float), np.array(first[3 + STATISTICS:], float) + 1e-6)

    parts = known.repartition(FIT_TASKS).mapInArrow(_equations(waves), "sums binary").collect()
    sums = sum(np.frombuffer(r.sums).reshape(2, WAVES + 1, WAVES + 2) for r in parts)
    ridge = np.diag([PENALTY] * WAVES + [1e-6])
    solve = lambda s: np.linalg.solve(s[:, :-1] + ridge, s[:, -1])
    other = np.stack([solve(sums[1]), solve(sums[0])])  # each half is scored by the other's model

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (waves(batch.column(0)) * other[batch.column(2).to_numpy()]).sum(axis=1)
            bins = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "label"])

    bins = sorted(known.mapInArrow(binned, "bin int, label double").groupBy("bin")
                  .agg(F.avg("label"), F.count("*")).collect())
    at, label, weight = np.array(bins, float).T
    steps = isotonic((at + 0.5) / BINS * 2 - 0.5, label, weight)
    weights = solve(sums.sum(axis=0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = waves(batch.column(1)) @ weights
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.interp(raw, *steps))], ["id", "score"])

    return stats.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str) -> Column:
    """A third of the ids, whose labels are never learnt from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_quality(spark, folder: str) -> DataFrame:
    """Per document: chance that it is marked as good, learnt without a held-out third."""
    known = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    found = quality_scores(read_table(spark, folder, "documents"), known.where(~held_out("doc_id")))
    return found.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
