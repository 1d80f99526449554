"""The incremental price-history stream: restarts, replays and batch equality."""

import datetime
import itertools
import json

import pytest

from oracle import assert_same_rows, data_dir, rows_of_spark
from pricewatch.plans import fuel
from pricewatch.session import read_table

H_SCHEMA = "station_id string, fuel string, valid_from date, valid_time string, price double, seen_on date"


def feed_document(spark, snapshot_id, day, price_day, price):
    """A made-up snapshot of one station with one fuel."""
    body = json.dumps({"codigo": "st1", "precios": {"93": {
        "precio": str(price), "fecha_actualizacion": price_day, "hora_actualizacion": "08:00:00"}}})
    return (snapshot_id, datetime.datetime.fromisoformat(day), body, datetime.date.fromisoformat(day))


def test_archive_round_trips_bodies(spark):
    base = data_dir("sf0.01")
    out = fuel.archive_raw_feed(spark, base)
    src = read_table(spark, base, "station_snapshots").select("snapshot_id", "load_date", "body")
    cols = ["snapshot_id", "load_date", "body"]
    assert_same_rows(rows_of_spark(out, cols), rows_of_spark(src, cols), label="archive")
