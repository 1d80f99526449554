"""Bounded, repeatable samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_rows(df: DataFrame, ids: DataFrame, id_column: str, rows: int) -> DataFrame:
    """Join ``df`` with at most ``rows`` rows of ``ids``, those with the smallest id hashes.

    The bound makes the broadcast safe at any size, and ``df`` is only scanned, not shuffled.
    """
    chosen = ids.where(F.col(id_column).isNotNull()).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return df.join(F.broadcast(chosen), id_column)
