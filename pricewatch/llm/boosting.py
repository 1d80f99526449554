"""Gradient-boosted trees, fitted on arrays or on every row of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Steps of a slope or bend. Whole numbers of them add up to the same sum in any order.
STEPS = 1 << 20

Questions = list[tuple[int, int]]  # feature, cut


def feature_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


class BoostedTrees:
    """Logistic boosting of symmetric trees over small non-negative integer features.

    Every level of a tree asks one question (feature above cut) of all rows, so a tree is a
    few comparisons and a table of leaf values. To choose it, sums over the rows by leaf,
    feature and value are enough; tasks add them up where the rows are.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 16):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.base, self.parts = 0.0, []

    def _sums(self, x: np.ndarray, y: np.ndarray, n: np.ndarray, questions: Questions) -> np.ndarray:
        """Slope and bend of rows that count ``n`` times, by leaf, feature and value."""
        chance, features = self.predict(x), x.shape[1]
        shape = (1 << len(questions), features, self.bins)
        cell = ((self._leaves(x, questions)[:, None] * features + np.arange(features)) * self.bins + x).ravel()
        return np.stack([np.bincount(cell, np.repeat(np.rint(v * STEPS) * n, features), np.prod(shape)).reshape(shape)
                         for v in (y - chance, chance * (1 - chance))]) / STEPS

    def _grow(self, sums: Callable[[Questions], np.ndarray]) -> tuple[Questions, np.ndarray]:
        questions: Questions = []
        for _ in range(self.depth):
            low = sums(questions).cumsum(axis=3)
            high = low[..., -1:] - low
            gain = (low[0] ** 2 / (low[1] + 1) + high[0] ** 2 / (high[1] + 1)).sum(axis=0)[:, :-1]
            feature, cut = map(int, np.unravel_index(gain.argmax(), gain.shape))
            questions.append((feature, cut))
        slope, bend = np.stack([low[:, :, feature, cut], high[:, :, feature, cut]], axis=2).reshape(2, -1)
        return questions, self.rate * slope / (bend + 1)

    def _fit(self, share: float, sums: Callable[[Questions], np.ndarray]) -> BoostedTrees:
        share = np.clip(share, 1e-3, 1 - 1e-3)
        self.base, self.parts = float(np.log(share / (1 - share))), []
        for _ in range(self.trees):
            self.parts.append(self._grow(sums))
        return self

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        return self._fit(y.mean(), lambda questions: self._sums(x, y, np.ones(len(y)), questions))

    def fit_table(self, rows: DataFrame, share: float) -> BoostedTrees:
        """Fit on all rows: ``features`` (lists), ``label`` and ``n``, how often each counts.

        ``share`` is that of true labels. Each level of a tree reads the table once; only sums
        of fixed size leave the tasks.
        """
        def sums(questions: Questions) -> np.ndarray:
            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = None
                for batch in batches:
                    if batch.num_rows:
                        label, n = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (1, 2))
                        own = self._sums(feature_rows(batch.column(0)), label, n, questions)
                        total = own if total is None else total + own
                if total is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

            parts = rows.select("features", "label", "n").mapInArrow(add, "sums binary").collect()
            return sum(np.frombuffer(part.sums) for part in parts).reshape(2, 1 << len(questions), -1, self.bins)
        return self._fit(share, sums)

    @staticmethod
    def _leaves(x: np.ndarray, questions: Questions) -> np.ndarray:
        leaf = np.zeros(len(x), np.int64)
        for feature, cut in questions:
            leaf = leaf * 2 + (x[:, feature] > cut)
        return leaf

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for questions, values in self.parts:
            score += values[self._leaves(x, questions)]
        return 1 / (1 + np.exp(-score))
