"""Queries checked against a brute-force or plainer version of the same job, and
the older station feed layout on documents built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricewatch.operators import history as H
from pricewatch.plans import fuel, gas


def test_station_price_asof_matches_daily_panel(spark, base):
    asof = fuel.station_price_asof(spark, base)
    panel = fuel.daily_price_panel(spark, base).select(
        "station_id", "fuel", "day", F.col("price").alias("panel_price"))
    joined = asof.join(panel, ["station_id", "fuel", "day"], "left")
    assert asof.count() > 0
    assert joined.count() == asof.count()
    mismatched = joined.filter(~F.col("price").eqNullSafe(F.col("panel_price")))
    assert mismatched.count() == 0
    assert asof.filter(F.col("price").isNotNull()).count() > 0


def test_gas_savings_with_forecast_extends_the_plain_ledger(spark, base):
    plain = gas.gas_monthly_savings(spark, base).select(
        "item_id", F.col("benchmark").alias("observed"))
    extended = gas.gas_savings_with_forecast(spark, base)
    both = extended.join(plain, "item_id", "full")
    assert both.count() == plain.count() == extended.count()
    # Every observed benchmark is kept as it was.
    observed = both.filter(F.col("observed").isNotNull())
    assert observed.filter(F.col("benchmark_source") != "observed").count() == 0
    assert observed.filter(F.abs(F.col("benchmark") - F.col("observed")) > 1e-9).count() == 0
    # Lines without a quote for their week are priced by a projection when their
    # series exists, and the projection is a positive price.
    projected = both.filter(F.col("observed").isNull() & F.col("benchmark").isNotNull())
    assert projected.filter(F.col("benchmark_source") != "forecast").count() == 0
    assert projected.filter(F.col("benchmark") <= 0).count() == 0
    saving_ok = F.abs(F.col("saving_rate") - (1 - F.col("unit_price") / F.col("benchmark"))) < 1e-9
    assert extended.filter(F.col("benchmark").isNotNull() & ~saving_ok).count() == 0


def legacy_doc(stations):
    return json.dumps({"data": stations})


def test_flatten_station_feed_legacy(spark):
    # Made-up stations in the older feed layout: padded and upper-case ids, a fuel
    # name that is not tracked, a missing fuel, a bad timestamp and an empty envelope.
    docs = [
        (dt.date(2023, 3, 1), legacy_doc([
            {"id": " CO1 ", "fecha_hora_actualizacion": "2023-02-28 13:05:00",
             "distribuidor": {"nombre": "BRAND A"}, "ubicacion": {"latitud": -33.4, "longitud": -70.6},
             "precios": {"gasolina 93": 1250.0, "petroleo diesel": 990.5, "kerosene": 700.0}},
            {"id": "co2", "fecha_hora_actualizacion": "not a time",
             "distribuidor": {"nombre": None}, "ubicacion": {"latitud": None, "longitud": None},
             "precios": {"gasolina 97": 1400.0}}])),
        (dt.date(2023, 3, 2), legacy_doc([])),
        (dt.date(2023, 3, 2), legacy_doc([
            {"id": "co3", "fecha_hora_actualizacion": "2023-03-01 08:00:00",
             "distribuidor": {"nombre": "BRAND B"}, "ubicacion": {"latitud": 1.0, "longitud": 2.0},
             "precios": {}}])),
    ]
    raw = spark.createDataFrame(docs, "load_date date, body string")
    got = sorted((r.station_id, r.fuel, r.price, r.valid_from, r.valid_time, r.brand)
                 for r in H.flatten_station_feed_legacy(raw).collect())
    assert got == [
        ("co1", "93", 1250.0, dt.date(2023, 2, 28), "13:05:00", "BRAND A"),
        ("co1", "DI", 990.5, dt.date(2023, 2, 28), "13:05:00", "BRAND A"),
        ("co2", "97", 1400.0, None, None, None),
    ]
