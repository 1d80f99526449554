"""Running totals over a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import materialize


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` (long, not negative) over all rows before this one.

    Rows are range-partitioned and sorted; each partition sums on its own, and a table with
    one row per partition supplies what came before it.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(value).to_numpy()
            sums = np.cumsum(values) + total
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums - values, pa.int64()), pa.array(np.full(len(sums), part, np.int32))],
                [*batch.schema.names, name, "_part"])

    schema = df.withColumns({name: F.lit(0).cast("long"), "_part": F.lit(0)}).schema
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add, schema),
                         "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.max(F.col(name) + F.col(value)).alias("_sum"))
               .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col(name) + F.col("_before")).select(*df.columns, name))
