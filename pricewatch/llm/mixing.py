"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, again from the front once it is
through. A document finishes at a virtual time: the words its source has served by then,
divided by the source's weight. In the order of that time all sources progress at their
weights, and the mix is the front of the queue up to the total budget. A source that runs out
of copies leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.llm.running import running_total
from pricewatch.session import materialize, read_table

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, share: float, copies: int) -> DataFrame:
    """Add ``target``: the budget by weight, capped at ``copies`` times the source's words.

    ``totals`` has one row per source: source, source_size, weight. Sources are sorted by the
    level at which they fill up. The level that is left for the rest rises while full sources
    are set aside and falls once others are, so its highest value is the common one.
    """
    cap = F.col("source_size") * copies
    every = Window.partitionBy()
    earlier = (Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = totals.withColumn("_level", F.try_divide(left, weights))
    level = F.max("_level").over(every)
    return levels.withColumn("target", F.coalesce(F.least(cap.cast("double"), level * F.col("weight")), F.lit(0.0))) \
        .drop("_level")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, copies: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how often each document enters a mix of ``share`` times all words.

    ``weights`` has one row per source (source, weight); a source without one stays out. No
    document enters more than ``copies`` times. Returns one row per input row: id, source, ``size`` in words,
    ``source_size``, ``target`` of the source, ``copies`` and ``taken`` (words taken, repeats
    counted). Other input columns are not returned, so none can clash. Null and blank texts
    have size 0 and enter no mix; null is a source of its own; a null id and repeated rows
    queue like any others; an empty table gives an empty one. The order depends on ids and
    sizes alone, so reruns agree.
    """
    sized = materialize(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"), "left") \
        .select("t.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
    targets = source_targets(named, share, copies)
    queue = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = materialize(targets.withColumn("source_start", F.coalesce(F.sum("source_size").over(queue), F.lit(0))),
                          "mix-targets")
    row = ["source_start", "shuffled", "id", "size"]
    rows = (sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("id", "d.source", "size", "source_size", "target", "weight", "source_start",
                    F.xxhash64("id", F.lit("mix")).alias("shuffled")))
    served = running_total(rows, row, "size", "served").withColumn("served", F.col("served") - F.col("source_start"))
    # The middle of a document decides its time, so that the cut errs to both sides alike.
    times = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda n: F.try_divide(
        F.col("served") + n * F.col("source_size") + F.col("size") / 2, F.col("weight")))
    queued = served.withColumn("times", times)
    fair = running_total(queued.where("size > 0").select("id", "shuffled", "size", F.explode("times").alias("time"))
                         .where("time is not null"), ["time", "shuffled", "id"], "size", "before")
    budget = targets.agg(F.sum("target").alias("budget"))
    cut = (fair.join(F.broadcast(budget)).where(F.col("before") + F.col("size") / 2 <= F.col("budget"))
           .agg(F.max("time").alias("cut")))  # one row, like the budget
    entered = F.when(F.col("size") > 0, F.size(F.filter("times", lambda t: t <= F.col("cut")))).otherwise(0)
    return (queued.join(F.broadcast(cut)).withColumn("copies", F.coalesce(entered, F.lit(0)))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                    "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source_column: str = "source") -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select(F.col(source_column).alias("source")).distinct()
            .withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))))


def documents_mixed(spark, folder: str) -> DataFrame:
    """Per document: words the mix takes, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
