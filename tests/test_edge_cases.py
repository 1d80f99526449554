"""Hand-worked rows, made up for the tests, for cases that the tables hold rarely or never."""

import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from pricewatch.functions import columns as C
from pricewatch.operators import gas, history, quotes


def test_malformed_fuel_entry_keeps_the_other_fuels(spark):
    good = {"precio": "1300", "fecha_actualizacion": "2024-01-02", "hora_actualizacion": "08:00:00"}
    bodies = [{"codigo": "a", "precios": {"93": [], "95": good, "97": "x"}}, {"codigo": "b", "precios": []}]
    df = spark.createDataFrame([(i, dt.date(2024, 1, 2), json.dumps(b)) for i, b in enumerate(bodies)],
                               "snapshot_id long, load_date date, body string")
    assert [(r.station_id, r.fuel, r.price) for r in history.flatten_station_feed(df).collect()] == [("a", "95", 1300.0)]
    assert [r.snapshot_id for r in history.drop_unpriced(df).collect()] == [0]


def test_region_typed_in_two_cases_prices_a_line_once(spark):
    day = dt.date(2024, 1, 3)
    lines = spark.createDataFrame([(1, 10, day, 7, 5810, 2.0, 100.0)], "item_id long, order_id long, order_date date, "
                                  "product_id long, agreement_id long, quantity double, unit_net double")
    catalogue = spark.createDataFrame([(7, 5810, 1, "BRAND", "15 KG", "Maule")], "product_id long, agreement_id long, "
                                      "type_id int, name string, model string, measure string")
    benchmark = spark.createDataFrame([("BRAND", "15 KG", r, dt.date(2024, 1, 1), p) for r, p in (("Maule", 100.0), ("MAULE", 300.0))],
                                      "brand string, model string, region string, week date, mean_price double")
    assert [r.benchmark for r in gas.gas_ledger(lines, catalogue, benchmark).collect()] == [200.0]


def test_box_stats_keep_a_null_region(spark):
    df = spark.createDataFrame([(r, "15 KG", float(p)) for r in (None, "Maule") for p in (1, 2, 3, 100)],
                               "region string, model string, price double")
    got = {r.region: (r.n, r.median, r.outliers) for r in gas.price_box_stats(df).collect()}
    assert got == {None: (4, 2.5, 1), "Maule": (4, 2.5, 1)}


def test_missing_time_is_midnight_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame([(dt.date(2024, 9, 8), None), (dt.date(2024, 9, 8), "10:05:07"), (None, "01:00:00")],
                                   "d date, t string")
        got = [r[0] for r in df.select(C.event_timestamp("d", "t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-09-08 00:00:00", "2024-09-08 10:05:07", None]


def test_chosen_capture_is_the_earliest_or_latest_and_cheapest(spark):
    early, late = dt.datetime(2024, 1, 3, 8), dt.datetime(2024, 1, 3, 9)
    rows = [(1, early, None, "a"), (1, early, 5.0, None), (1, early, 5.0, "b"), (1, late, 9.0, "a"), (1, late, 7.0, "a"),
            (1, late, None, "z"), (None, late, None, None), (None, late, None, None)]
    captures = spark.createDataFrame(rows, "store_id long, captured_at timestamp_ntz, price double, store_name string") \
        .selectExpr("*", "date'2024-01-07' report_date", "7L product_code", "cast(null as string) product_url")
    for keep, want in (("first", (1, early, 5.0, "b")), ("last", (1, late, 7.0, "a"))):
        got = quotes.chosen_captures(captures, keep).orderBy(F.desc("store_id"))
        assert got.columns == captures.columns
        assert [tuple(r)[:4] for r in got.collect()] == [want, (None, late, None, None)]
