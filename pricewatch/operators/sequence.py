"""Sequential ids and running sums over a sorted order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import materialize

_POSITION_BITS = 33


def sequential_ids(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` across the whole DataFrame.

    The rows are range-partitioned and sorted, each row gets its position inside its
    partition, and a small table of per-partition counts (one row per partition)
    turns positions into global numbers. The sorted rows and their ids are written
    to the shared folder first, so both passes see the same ids even after a lost
    executor. Rows equal in every ``order`` column are interchangeable.
    """
    sorted_rows = materialize(df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                              .withColumn("_mid", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    counts = (sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (sorted_rows.withColumn("_part", part).withColumn("_pos", pos)
                .join(F.broadcast(offsets.select("_part", "_offset")), "_part", "inner"))
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))


def running_sums(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group and distinct ``value``: the sum of all values at least as large, and of all.

    Returns the ``by`` columns, ``value``, ``cum_<value>`` and ``total_<value>``. Equal values
    are summed first, then sorted by range partitions, so that the values of a large group
    spread over many tasks. Each partition sums its own part of a group; a table with one row
    per partition and group supplies the sum of the parts before it. The ``by`` columns and
    ``value`` have no nulls.
    """
    tied = df.groupBy(*by, value).agg(F.sum(value).alias("_tied"))
    ranked = materialize(tied.orderBy(*by, F.col(value).desc()).withColumn("_mid", F.monotonically_increasing_id()),
                         "sorted-values").withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    own = Window.partitionBy("_part", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*by)
    parts = (ranked.groupBy("_part", *by).agg(F.sum("_tied").alias("_sum"))
             .withColumn("_before", F.coalesce(
                 F.sum("_sum").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             .withColumn("_total", F.sum("_sum").over(group)))
    return (ranked.withColumn("_run", F.sum("_tied").over(own)).join(parts, ["_part", *by])
            .select(*by, value, (F.col("_before") + F.col("_run")).alias(f"cum_{value}"),
                    F.col("_total").alias(f"total_{value}")))
