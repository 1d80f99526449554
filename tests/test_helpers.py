"""Hand-worked cases for file scans, unions, scope rules and text helpers, on small
rows built here, including odd rows (NULLs, repeats, lock files)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from pricewatch.functions import columns as C
from pricewatch.operators import orders as O
from pricewatch.sources import files

D = dt.date


def test_scan_matching_files_and_file_dates(spark, tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    # Made-up capture files: two weekly files, an office lock file and another report.
    names = ["weekly_prices_07-01-2024.parquet", "Weekly_Prices_14-01-2024.parquet",
             "~$weekly_prices_14-01-2024.parquet", "monthly_summary_31-01-2024.parquet"]
    for i, name in enumerate(names):
        pq.write_table(pa.table({"v": [i, i]}), str(folder / name))
    picked = files.scan_matching_files(spark, str(folder), include=["weekly_prices"])
    got = sorted((r["source_file"], r["v"]) for r in picked.collect())
    assert got == [("Weekly_Prices_14-01-2024.parquet", 1), ("Weekly_Prices_14-01-2024.parquet", 1),
                   ("weekly_prices_07-01-2024.parquet", 0), ("weekly_prices_07-01-2024.parquet", 0)]
    dated = files.scan_with_file_date(spark, str(folder), r"(\d{2}-\d{2}-\d{4})", "dd-MM-yyyy")
    by_file = {r["source_file"]: r["file_date"] for r in dated.collect()}
    assert by_file == {"weekly_prices_07-01-2024.parquet": D(2024, 1, 7),
                       "Weekly_Prices_14-01-2024.parquet": D(2024, 1, 14),
                       "~$weekly_prices_14-01-2024.parquet": D(2024, 1, 14),
                       "monthly_summary_31-01-2024.parquet": D(2024, 1, 31)}


def test_filter_regional_scope(spark):
    lines = spark.createDataFrame(
        [(1, "T1", "GAS 15 KG REGION CENTRAL"), (2, "T1", "GAS 15 KG NORTE"), (3, "T2", "PAPER"),
         (4, "T3", "PAPER CENTRAL"), (5, "T3", "PAPER"), (6, "T9", "ANY"), (7, "T1", None),
         (8, None, "PAPER")],
        "item_id int, tender_id string, item_name string")
    rules = spark.createDataFrame(
        [("T1", "region central", None), ("T2", None, None), ("T3", None, "Central")],
        "tender_id string, must_contain string, must_lack string")
    kept = sorted(r["item_id"] for r in O.filter_regional_scope(lines, rules).collect())
    # T1 needs the token (case-insensitive), T2 passes all, T3 must lack it; tenders
    # without a rule (or NULL) fail, and a NULL name fails a required token.
    assert kept == [1, 3, 5]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Hárdware ",), ("ÑANDÚ",), (None,)], "t string")
    got = [tuple(r) for r in df.select(C.fold_text("t"), C.strip_accents("t")).collect()]
    assert got == [("hardware", "  Hardware "), ("nandu", "NANDU"), (None, None)]
    bad = spark.createDataFrame([("RegiÃ³n Metropolitana",), ("Ã‘uble",), ("plain",)], "t string")
    assert [r[0] for r in bad.select(C.repair_misdecoded("t")).collect()] == [
        "Región Metropolitana", "Ñuble", "plain"]


def test_sinks_append_evolve_and_snapshot(spark, tmp_path):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    target = str(tmp_path / "history")
    schema = StructType([StructField("station_id", StringType()), StructField("price", DoubleType()),
                         StructField("valid_time", StringType())])
    first = spark.createDataFrame([("s1", "1200.5")], "station_id string, price string")
    files.append_table(first, target, schema)
    second = spark.createDataFrame([("s2", "oops", "10:00:00")], "station_id string, price string, valid_time string")
    files.append_table(second, target, schema)
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    # Text prices are cast (bad text reads NULL) and a missing column reads NULL.
    assert got == [("s1", 1200.5, None), ("s2", None, "10:00:00")]

    newer = spark.createDataFrame([("s3", 999.0, None, D(2024, 5, 1))],
                                  "station_id string, price double, valid_time string, loaded_on date")
    files.append_table(newer, target)
    evolved = files.evolve_table(spark, target, "loaded_on", "date")
    loaded = sorted((r["station_id"], r["loaded_on"]) for r in evolved.collect())
    assert loaded == [("s1", None), ("s2", None), ("s3", D(2024, 5, 1))]

    copy = str(tmp_path / "copy")
    files.snapshot_table(evolved, copy)
    assert "valid_time" not in spark.read.parquet(copy).columns
    assert spark.read.parquet(copy).count() == 3
