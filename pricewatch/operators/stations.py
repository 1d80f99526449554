"""Fuel stations: gaps in their price feed, their neighbours, and what switching would save."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators import fuel as FU
from pricewatch.operators import history as H
from pricewatch.session import materialize

EARTH_RADIUS_KM = 6371.0


def station_feed_gaps(snapshots: DataFrame, purchases: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Runs of days without a station in the price feed, and the fuel bought there meanwhile.

    A run lies between two days on which the station reported a price, or is open up to the
    feed's latest day. ``purchases`` are normalized statement rows; repeated ones all count.
    """
    last_day = snapshots.select(F.max("load_date")).scalar()
    present = H.flatten_station_feed(snapshots).select("station_id", "load_date").dropna().distinct()
    following = F.lead("load_date").over(Window.partitionBy("station_id").orderBy("load_date"))  # a row a day at most
    gaps = (present.withColumn("following", following)
            .select("station_id", F.date_add("load_date", 1).alias("first_day"),
                    F.coalesce(F.date_sub("following", 1), last_day).alias("last_day"),
                    F.col("following").isNull().alias("is_open"))
            .filter("first_day <= last_day"))
    pairs = FU.crosswalk_pairs(crosswalk).withColumnRenamed("supplier_station_id", "station_ref")
    bought = (purchases.filter("litres > 0").groupBy("station_ref", F.col("txn_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("litres").alias("litres"))
              .join(pairs, "station_ref"))
    return (gaps.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
            .join(bought, ["station_id", "day"], "left").groupBy("station_id", "first_day", "last_day", "is_open")
            .agg(F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"))
            .select("station_id", "first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"),
                    "is_open", "purchases", "litres"))


def station_places(feed: DataFrame) -> DataFrame:
    """Latest known latitude and longitude of each station in the flattened feed."""
    return (feed.dropna(subset=["station_id", "latitude", "longitude"]).groupBy("station_id")
            .agg(F.max_by(F.struct("latitude", "longitude"), F.struct("load_date", "snapshot_id")).alias("place"))
            .select("station_id", "place.*"))


def great_circle_km(lat1, lon1, lat2, lon2):
    """Distance in km between two points given in degrees, on a sphere."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_stations(stations: DataFrame, count: int = 5, reach_km: float = 12.0) -> DataFrame:
    """The ``count`` nearest other stations with the same fuel, ties by the smaller id.

    ``stations`` has ``station_id``, ``fuel``, ``latitude`` and ``longitude``. Space is cut into
    cubes of edge ``reach_km``, so that all stations within reach lie in the 27 cubes around a
    station. Those with too few neighbours within reach go on to cubes four times as wide,
    until one cube holds half the globe. Returns ``station_id``, ``fuel``, ``neighbour`` and
    ``distance_km``.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    key, found, left, whole = ["station_id", "fuel"], [], stations, False
    while not whole:
        edge = reach_km / EARTH_RADIUS_KM
        whole = edge >= 2
        cubes = {name: F.floor(value / edge) for name, value in axes.items()}
        around = left.withColumns(cubes)
        for name in axes:
            around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
        others = stations.select("fuel", F.col("station_id").alias("neighbour"), F.col("latitude").alias("lat"),
                                 F.col("longitude").alias("lon"), *[c.alias(name) for name, c in cubes.items()])
        near = (around.join(others, ["fuel", *axes]).filter("station_id != neighbour")
                .select(*key, "neighbour", great_circle_km("latitude", "longitude", "lat", "lon").alias("distance_km")))
        if not whole:  # a straight line is shorter than the arc; the margin is for rounding
            near = near.filter(F.col("distance_km") <= reach_km * 0.999)
        nearest = near.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("distance_km", "neighbour"))) \
            .filter(F.col("rank") <= count)
        nearest = materialize(nearest, "near-stations")
        settled = nearest if whole else nearest.join(nearest.filter(F.col("rank") == count).select(*key), key, "left_semi")
        found.append(settled.drop("rank"))
        left = materialize(left.join(settled.select(*key).distinct(), key, "left_anti"), "stations-left")
        whole = whole or left.isEmpty()
        reach_km *= 4
    return reduce(DataFrame.unionByName, found)


def cheaper_station_nearby(ledger: DataFrame, feed: DataFrame, history: DataFrame, count: int = 5) -> DataFrame:
    """Per month, station and fuel: the neighbour that would have saved its buyers most.

    ``ledger`` is the fuel ledger; only priced purchases count. Each purchase day is priced
    again at the list price of the ``count`` nearest stations; days on which a neighbour has no
    price are left out. Without a neighbour that saves anything the last three columns are null.
    """
    group = ["month", "station_id", "fuel"]
    days = materialize(ledger.filter("priced").groupBy(*group, "feed_fuel", "txn_date")
                       .agg(F.sum("litres").alias("litres"), F.sum(F.col("list_price") * F.col("litres")).alias("listed")),
                       "purchase-days")
    sold = history.select("station_id", "fuel").distinct()
    # A station that buyers used has a list price, so it is among those that sell the fuel.
    neighbours = nearest_stations(materialize(station_places(feed).join(sold, "station_id"), "placed-stations"), count)
    options = days.join(neighbours.withColumnRenamed("fuel", "feed_fuel"), ["station_id", "feed_fuel"])
    prices = H.price_asof(options.select(F.col("neighbour").alias("station_id"), F.col("feed_fuel").alias("fuel"),
                                         F.col("txn_date").alias("day")), history)
    prices = prices.dropna().select(F.col("station_id").alias("neighbour"), F.col("fuel").alias("feed_fuel"),
                                    F.col("day").alias("txn_date"), "price")
    # Decimal sums do not depend on the order of rows, so equal prices give equal savings.
    saving = F.sum((F.col("listed") - F.col("price") * F.col("litres")).cast("decimal(28,6)"))
    best = (options.join(prices, ["neighbour", "feed_fuel", "txn_date"]).groupBy(*group, "neighbour", "distance_km")
            .agg(saving.alias("saving")).filter("saving > 0").groupBy(*group)
            .agg(F.min(F.struct((-F.col("saving")).alias("cost"), "neighbour", "distance_km")).alias("best")))
    return (days.groupBy(*group).agg(F.sum("litres").alias("litres")).join(best, group, "left")
            .select(*group, "litres", F.col("best.neighbour").alias("switch_to"),
                    (-F.col("best.cost")).cast("double").alias("switch_saving"), F.col("best.distance_km").alias("distance_km")))
