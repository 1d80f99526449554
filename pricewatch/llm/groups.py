"""Join rows with the figures of their groups when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with a larger share of all rows than this is joined without a shuffle.
LARGE_SHARE = 1e-3


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each row with the columns of its group.

    ``groups`` has one row per key, with its number of rows in ``size``. At most
    1 / LARGE_SHARE groups can be large, which bounds the table that is broadcast; their rows
    stay where they are. All other rows are shuffled, and no key is left that could fill a
    task. Both tables are read twice, so they should be written ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total * LARGE_SHARE
    large, small = groups.where(is_large), groups.where(~is_large)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(rest.join(small, key))
