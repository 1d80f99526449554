"""Exact quantiles of counted values per group, without holding a group in one task."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import materialize

# monotonically_increasing_id() keeps the partition index above this bit.
_POSITION_BITS = 33


def exact_quantiles(counted: DataFrame, by: Iterable[str], value: str, weight: str,
                    probs: Iterable[float], name: str = "q") -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per group of ``by``.

    Each row stands for ``weight`` copies of its value (a value and its count).
    For the n values of a group sorted ascending, quantile p is
    ``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with ``pos = (n - 1) * p`` counted
    from 0, ``lo = floor(pos)`` and ``hi = ceil(pos)``: the usual continuous rule.

    The rows are sorted by (group, value) with a range-partitioned sort, so a
    group holding a large share of the values is split over many tasks. Each row's
    running count inside its sorted partition, plus its group's count in earlier
    partitions (a small table with one row per partition and group), gives the
    ranks the row covers; only the rows covering a needed rank go on. Returns the
    ``by`` columns and an array column ``name`` in the order of ``probs``.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    rows = (counted.select(*by, F.col(value).cast("double").alias("_v"),
                           F.col(weight).cast("bigint").alias("_w"))
            .filter(F.col("_v").isNotNull() & (F.col("_w") > 0)))
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col("_v").asc()]
    ranked = materialize(rows.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()),
                         "ranked-values")
    ranked = ranked.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    running = (Window.partitionBy("_part", *by).orderBy("_mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranked.withColumn("_run", F.sum("_w").over(running))

    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (ranked.groupBy("_part", *by).agg(F.sum("_w").alias("_bn"))
              .withColumn("_off", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)))
              .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*by))))
    needed = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        for upper, rank in ((0, F.floor(pos)), (1, F.ceil(pos))):
            needed.append(F.struct(F.lit(i).alias("i"), F.lit(upper).alias("upper"),
                                   (rank + 1).cast("bigint").alias("k")))
    first, last = F.col("_off"), F.col("_off") + F.col("_bn")
    blocks = (blocks.withColumn("_need", F.filter(F.array(*needed),
                                                  lambda s: (s["k"] > first) & (s["k"] <= last)))
              .filter(F.size("_need") > 0)
              .select(F.col("_part").alias("_bpart"), *[F.col(c).alias(f"_b_{c}") for c in by],
                      "_off", "_n", "_need"))

    same = F.col("_part") == F.col("_bpart")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    after = F.col("_off") + F.col("_run")
    before = after - F.col("_w")
    hits = (ranked.join(blocks, same, "inner")
            .select(*by, "_v", "_n",
                    F.explode(F.filter("_need", lambda s: (s["k"] > before) & (s["k"] <= after)))
                    .alias("_s")))
    ends = (hits.groupBy(*by, F.col("_s.i").alias("_i"))
            .agg(F.max(F.when(F.col("_s.upper") == 0, F.col("_v"))).alias("_lo"),
                 F.max(F.when(F.col("_s.upper") == 1, F.col("_v"))).alias("_hi"),
                 F.max("_n").alias("_n")))
    p = F.element_at(F.array(*[F.lit(x) for x in probs]), F.col("_i") + 1)
    pos = (F.col("_n") - 1) * p
    q = F.col("_lo") + (pos - F.floor(pos)) * (F.col("_hi") - F.col("_lo"))
    per_group = ends.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_i", q.alias("q"))))
                                      .alias("_qs"))
    return per_group.select(*by, F.transform("_qs", lambda s: s["q"]).alias(name))
