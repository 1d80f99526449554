"""Price intervals as a stored table that each load of snapshots extends.

A station's fuel has one open interval, the price last seen, and closed ones before it. A
merge reads only the open intervals and the new snapshots. It writes the intervals that it
closed and all that are open now to a folder of its own, and then adds a row to the table of
merges. That row is the switch: a merge that fails before it leaves nothing a reader sees.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.operators.history import CHANGE_KEY

INTERVAL_COLUMNS = [*CHANGE_KEY, "price", "first_seen", "last_seen"]
STORED_SCHEMA = "station_id string, fuel string, price double, first_seen date, last_seen date, merge string, is_open boolean"


def merges(spark: SparkSession, path: str) -> list[Row]:
    """The finished merges in order: number, folder name, and the last load date each covers."""
    try:
        return spark.read.parquet(f"{path}/merges").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{path}/intervals")


def read_intervals(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """All intervals after the latest merge, or after merge ``number``."""
    done = [m for m in merges(spark, path) if number is None or m.number <= number]
    if not done:
        return spark.createDataFrame([], STORED_SCHEMA).select(*INTERVAL_COLUMNS)
    closed = F.col("merge").isin([m.merge for m in done]) & ~F.col("is_open")
    return (_stored(spark, path).filter(closed | ((F.col("merge") == done[-1].merge) & F.col("is_open")))
            .select(*INTERVAL_COLUMNS))


def extend_intervals(open_intervals: DataFrame, flat: DataFrame) -> DataFrame:
    """Open intervals carried on by later snapshots; ``is_open`` marks each key's last one.

    Per key and load day the last snapshot's price counts. A new key opens an interval; the
    same price as the open interval extends its ``last_seen``; a different price opens a new
    one; days without the key change nothing.
    """
    days = (flat.groupBy(*CHANGE_KEY, F.col("load_date").alias("first_seen"))
            .agg(F.max_by("price", "snapshot_id").alias("price")).withColumn("last_seen", F.col("first_seen")))
    in_order = Window.partitionBy(*CHANGE_KEY).orderBy("first_seen")
    steps = (open_intervals.select(*INTERVAL_COLUMNS).unionByName(days)
             .withColumn("opens", (~F.lag("price").over(in_order).eqNullSafe(F.col("price"))).cast("int"))
             .withColumn("interval", F.sum("opens").over(in_order)))
    found = (steps.groupBy(*CHANGE_KEY, "interval")
             .agg(F.first("price").alias("price"), F.min("first_seen").alias("first_seen"),
                  F.max("last_seen").alias("last_seen")))
    latest = F.max("interval").over(Window.partitionBy(*CHANGE_KEY))
    return found.withColumn("is_open", F.col("interval") == latest).select(*INTERVAL_COLUMNS, "is_open")


def merge_snapshots(flat: DataFrame, path: str) -> None:
    """Extend the stored intervals by flattened snapshots of later load dates.

    Load dates that an earlier merge covers are skipped, so a repeated load changes nothing.
    """
    spark, done = flat.sparkSession, merges(flat.sparkSession, path)
    before = spark.createDataFrame([], STORED_SCHEMA)
    if done:
        before = _stored(spark, path).filter((F.col("merge") == done[-1].merge) & F.col("is_open"))
        flat = flat.filter(F.col("load_date") > done[-1].through)
    through = flat.agg(F.max("load_date")).first()[0]
    if through is None:
        return
    merge = uuid.uuid4().hex
    extend_intervals(before, flat).write.partitionBy("is_open").parquet(f"{path}/intervals/merge={merge}")
    switch = [(len(done), merge, through)]
    spark.createDataFrame(switch, "number int, merge string, through date").coalesce(1).write.mode("append") \
        .parquet(f"{path}/merges")
