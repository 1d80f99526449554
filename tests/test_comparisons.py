"""Comparison jobs on hand-worked rows, and against plain versions over the test tables."""

import datetime as dt
import math

import pytest

from oracle import data_dir
from pricewatch.operators import stations as S
from pricewatch.plans import fuel

D = dt.date.fromisoformat


def test_station_feed_gaps(spark):
    # Feed documents made up for this test: station b has no price on its second day.
    body = '{"codigo": "%s", "precios": {"93": {"precio": "%s"}}}'
    seen = [("a", 1, "900"), ("a", 1, "900"), ("a", 4, "900"), ("b", 2, "900"), ("b", 3, "-"), ("c", 6, "900")]
    snapshots = spark.createDataFrame([(n, D(f"2024-03-0{day}"), body % (code, price)) for n, (code, day, price) in enumerate(seen)],
                                      "snapshot_id long, load_date date, body string")
    bought = spark.createDataFrame([("r", D("2024-03-02"), 5.0), ("r", D("2024-03-02"), 5.0), ("r", D("2024-03-04"), 7.0),
                                    ("r", D("2024-03-06"), -1.0), ("r", None, 7.0), ("x", D("2024-03-02"), 7.0)],
                                   "station_ref string, txn_date date, litres double")
    crosswalk = spark.createDataFrame([("r", "a"), ("r", "a"), ("r", "b")], "supplier_station_id string, station_id string")
    got = sorted((r.station_id, r.first_day.day, r.last_day.day, r.days, r.is_open, r.purchases, r.litres)
                 for r in S.station_feed_gaps(snapshots, bought, crosswalk).collect())
    assert got == [("a", 2, 3, 2, False, 2, 10.0), ("a", 5, 6, 2, True, 0, 0.0), ("b", 3, 6, 4, True, 1, 7.0)]


def test_nearest_stations_match_all_distances(spark):
    # Made-up places: a dense town, two stations on one spot, and far ones across the date line and at a pole.
    places = [(f"t{i:02}", -33.4 + (i * 7 % 10) / 500, -70.6 + (i * 3 % 10) / 400) for i in range(12)]
    places += [("s1", -36.8, -73.0), ("s2", -36.8, -73.0), ("w", -17.0, 179.9), ("e", -17.0, -179.9), ("p", 90.0, 0.0)]
    stations = spark.createDataFrame([(*p, fuel) for p in places for fuel in ("93", "DI") if (p[0], fuel) != ("e", "DI")],
                                     "station_id string, latitude double, longitude double, fuel string")
    got = {}
    for r in S.nearest_stations(stations, 3).collect():
        got.setdefault((r.station_id, r.fuel), []).append((r.distance_km, r.neighbour))

    def distance(a, b):
        (_, lat1, lon1), (_, lat2, lon2) = [(p[0], *map(math.radians, p[1:])) for p in (a, b)]
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))

    assert len(got) == 2 * len(places) - 1
    for (station, kind), near in got.items():
        sold = [p for p in places if (p[0], kind) != ("e", "DI")]
        own = next(p for p in sold if p[0] == station)
        assert [d for d, _ in sorted(near)] == pytest.approx(sorted(distance(own, p) for p in sold if p is not own)[:3], abs=1e-6)
    assert sorted(got["s1", "93"])[0] == (0.0, "s2")


def test_cheaper_station_nearby(spark):
    change = "station_id string, fuel string, valid_from date, valid_time string, price double"
    history = spark.createDataFrame([(s, "DI", D("2024-03-01"), None, p) for s, p in
                                     (("a", 1000.0), ("b", 900.0), ("c", 900.0), ("d", 950.0), ("far", 300.0))]
                                    + [("a", "DI", D("2024-03-31"), None, 1000.0)], change)
    feed = spark.createDataFrame([("b", 0.0, 0.01), ("c", 0.0, 0.02), ("a", 0.0, 0.0), ("far", 50.0, 50.0)],
                                 "station_id string, latitude double, longitude double") \
        .selectExpr("*", "date'2024-03-01' load_date", "1L snapshot_id")
    ledger = spark.createDataFrame([(s, 10.0, price, True) for s, price in (("a", 1000.0), ("a", 1000.0), ("b", 900.0), ("d", 950.0))]
                                   + [("a", 99.0, None, False)], "station_id string, litres double, list_price double, priced boolean") \
        .selectExpr("*", "date'2024-03-01' month", "date'2024-03-05' txn_date", "'99' fuel", "'DI' feed_fuel")
    got = {r.station_id: tuple(r)[3:] for r in S.cheaper_station_nearby(ledger, feed, history, 2).collect()}
    assert got == {"a": (20.0, "b", 2000.0, pytest.approx(1.112, abs=1e-3)), "b": (10.0, None, None, None),
                   "d": (10.0, None, None, None)}
