"""Price intervals: daily merges against one replay, repeated loads, and failed merges."""

import datetime

import pytest
from pyspark.sql import functions as F

from pricewatch.operators import intervals as IV

FLAT = "station_id string, fuel string, price double, load_date date, snapshot_id long"


def day(k):
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=k)


def feed(spark):
    """Made-up prices of three stations; one is missing for some days, one is fetched twice a day."""
    rows = [("a", "93", float(10 + k // 3), day(k), k) for k in range(9)]
    rows += [("b", "93", 5.0, day(k), k) for k in (0, 1, 6, 7)]
    rows += [("c", "DI", price, day(k), 100 * k + n) for k in range(3, 8) for n, price in enumerate((1.0, 2.0 + k // 6))]
    return spark.createDataFrame(rows, FLAT)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


EXPECTED = [("a", "93", 10.0, day(0), day(2)), ("a", "93", 11.0, day(3), day(5)), ("a", "93", 12.0, day(6), day(8)),
            ("b", "93", 5.0, day(0), day(7)), ("c", "DI", 2.0, day(3), day(5)), ("c", "DI", 3.0, day(6), day(7))]


def test_daily_merges_equal_one_replay(spark, tmp_path):
    flat, daily, once = feed(spark), str(tmp_path / "daily"), str(tmp_path / "once")
    assert rows_of(IV.read_intervals(spark, daily)) == []
    for k in range(9):
        IV.merge_snapshots(flat.filter(F.col("load_date") == F.lit(day(k))), daily)
    IV.merge_snapshots(flat, once)
    assert rows_of(IV.read_intervals(spark, daily)) == rows_of(IV.read_intervals(spark, once)) == EXPECTED
    IV.merge_snapshots(flat, daily)  # a repeated load
    assert len(IV.merges(spark, daily)) == 9 and rows_of(IV.read_intervals(spark, daily)) == EXPECTED
    assert rows_of(IV.read_intervals(spark, daily, 2)) == [("a", "93", 10.0, day(0), day(2)), ("b", "93", 5.0, day(0), day(1))]


def test_failed_merge_leaves_the_table_readable(spark, tmp_path):
    flat, path = feed(spark), str(tmp_path / "table")
    early = flat.filter(F.col("load_date") <= F.lit(day(4)))
    IV.merge_snapshots(early, path)
    before = rows_of(IV.read_intervals(spark, path))
    broken = flat.withColumn("price", F.when(F.col("load_date") == F.lit(day(7)), F.raise_error(F.lit("lost")))
                             .otherwise(F.col("price")))
    with pytest.raises(Exception, match="lost"):
        IV.merge_snapshots(broken, path)
    assert rows_of(IV.read_intervals(spark, path)) == before
    IV.merge_snapshots(flat, path)
    assert rows_of(IV.read_intervals(spark, path)) == EXPECTED
