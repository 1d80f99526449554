"""Fuel station price feed and price-change history.

The regulator publishes one JSON object per station with a price object keyed by
fuel. ``flatten_station_feed`` turns landed snapshots into one row per station and
fuel; the other operators maintain the change history from those rows. Parquet
tables cannot be updated in place, so every maintenance step returns the rows a sink
appends or writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import columns as C
from pricewatch.session import materialize

FEED_SCHEMA = (
    "codigo string, distribuidor struct<marca:string>, "
    "ubicacion struct<latitud:string, longitud:string, direccion:string, codigo_comuna:string, "
    "nombre_comuna:string, codigo_region:string, nombre_region:string>, "
    "precios map<string, string>"
)
# Each fuel's entry is parsed on its own, so a malformed one does not lose the others.
FEED_PRICE_SCHEMA = "precio string, fecha_actualizacion string, hora_actualizacion string"
# The older feed: a 'data' envelope, one timestamp per station, prices keyed by fuel name.
LEGACY_FEED_SCHEMA = (
    "data array<struct<id:string, fecha_hora_actualizacion:string, distribuidor:struct<nombre:string>, "
    "ubicacion:struct<latitud:double, longitud:double>, precios:map<string,double>>>"
)
LEGACY_FUEL_KEYS = {"gasolina 93": "93", "gasolina 95": "95", "gasolina 97": "97",
                    "petroleo diesel": "DI"}

CHANGE_KEY = ["station_id", "fuel"]
CHANGE_COLUMNS = ["station_id", "fuel", "valid_from", "valid_time", "price"]
HISTORY_COLUMNS = ["station_id", "fuel", "valid_from", "valid_time", "price", "seen_on"]
FLAT_COLUMNS = ["snapshot_id", "load_date", "station_id", "brand", "region", "latitude",
                "longitude", "fuel", "price", "valid_from", "valid_time"]


def parsed_feed(snapshots: DataFrame, body: str = "body") -> DataFrame:
    """Snapshots with the JSON body parsed; a non-object ``precios`` reads NULL."""
    return snapshots.withColumn("doc", F.from_json(F.col(body), FEED_SCHEMA))


def _price_entry(key: str):
    return F.from_json(F.try_element_at(F.col("doc.precios"), F.lit(key)), FEED_PRICE_SCHEMA)


def fuel_entries(fuels=config.STATION_FEED_FUELS):
    """Array of (fuel, price, valid_from, valid_time) for the listed fuel keys."""
    out = []
    for key in fuels:
        entry = _price_entry(key)
        out.append(F.struct(
            F.lit(key).alias("fuel"),
            F.trim(entry["precio"]).try_cast("double").alias("price"),
            F.try_to_date(entry["fecha_actualizacion"], "yyyy-MM-dd").alias("valid_from"),
            entry["hora_actualizacion"].alias("valid_time")))
    return F.array(*out)


def flatten_station_feed(snapshots: DataFrame, fuels=config.STATION_FEED_FUELS) -> DataFrame:
    """One row per snapshot and fuel with a numeric price, with its own change date
    and time. Keys other than the listed fuels (such as 'GLP') are ignored."""
    doc = parsed_feed(snapshots)
    return (doc.select(
        "snapshot_id", "load_date",
        F.lower(F.trim("doc.codigo")).alias("station_id"),
        F.col("doc.distribuidor.marca").alias("brand"),
        F.col("doc.ubicacion.nombre_region").alias("region"),
        F.trim("doc.ubicacion.latitud").try_cast("double").alias("latitude"),
        F.trim("doc.ubicacion.longitud").try_cast("double").alias("longitude"),
        F.inline(fuel_entries(fuels)))
        .filter(F.col("price").isNotNull())
        .select(*FLAT_COLUMNS))


def station_price_columns(snapshots: DataFrame, fuels=config.STATION_FEED_FUELS) -> DataFrame:
    """Wide form: one row per snapshot with one price column per fuel key."""
    doc = parsed_feed(snapshots)
    return doc.select("snapshot_id", *[
        F.trim(_price_entry(k)["precio"]).try_cast("double").alias(k)
        for k in fuels])


def unpivot_prices(wide: DataFrame, ids=("snapshot_id",), fuels=config.STATION_FEED_FUELS) -> DataFrame:
    """Wide price columns to one (fuel, price) row each, missing prices dropped."""
    return (wide.unpivot(list(ids), list(fuels), "fuel", "price")
            .filter(F.col("price").isNotNull()))


def drop_unpriced(snapshots: DataFrame, fuels=config.STATION_FEED_FUELS) -> DataFrame:
    """Snapshots that carry at least one listed fuel with a numeric price.

    A filter on the parsed body, so it needs no shuffle.
    """
    doc = parsed_feed(snapshots)
    has_price = F.exists(fuel_entries(fuels), lambda e: e["price"].isNotNull())
    return doc.filter(has_price).drop("doc")


def flatten_station_feed_legacy(raw: DataFrame, load_date_col: str = "load_date",
                                body: str = "body") -> DataFrame:
    """Older feed: explode the 'data' envelope; prices are keyed by fuel name and
    every fuel of a station shares the station's update timestamp."""
    doc = raw.withColumn("doc", F.from_json(F.col(body), LEGACY_FEED_SCHEMA))
    st = doc.select(load_date_col, F.explode("doc.data").alias("s"))
    ts = F.try_to_timestamp(F.col("s.fecha_hora_actualizacion"), F.lit("yyyy-MM-dd HH:mm:ss"))
    entries = F.array(*[
        F.struct(F.lit(code).alias("fuel"),
                 F.try_element_at(F.col("s.precios"), F.lit(name)).alias("price"))
        for name, code in LEGACY_FUEL_KEYS.items()])
    return (st.select(F.col(load_date_col).alias("load_date"),
                      F.lower(F.trim("s.id")).alias("station_id"),
                      F.col("s.distribuidor.nombre").alias("brand"),
                      F.col("s.ubicacion.latitud").alias("latitude"),
                      F.col("s.ubicacion.longitud").alias("longitude"),
                      F.to_date(ts).alias("valid_from"),
                      F.date_format(ts, "HH:mm:ss").alias("valid_time"),
                      F.inline(entries))
            .filter(F.col("price").isNotNull()))


def add_date_keys(flat: DataFrame) -> DataFrame:
    """'yyyyMMdd' and 'yyyyMM' keys of the change date, and the snapshot key:
    station id followed by the load date without dashes."""
    return flat.select(
        "snapshot_id", "fuel",
        F.date_format("valid_from", "yyyyMMdd").alias("day_key"),
        F.date_format("valid_from", "yyyyMM").alias("month_key"),
        F.concat(F.col("station_id"), F.date_format("load_date", "yyyyMMdd")).alias("snapshot_key"))


def staged_changes(flat: DataFrame) -> DataFrame:
    return flat.select(*CHANGE_COLUMNS)


def change_order(prefix: str = ""):
    """Ordering key of a change: date, then time of day with NULL as midnight."""
    return F.struct(F.col(prefix + "valid_from").alias("d"),
                    C.time_or_midnight(F.col(prefix + "valid_time")).alias("t"))


def drop_already_loaded(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged changes with no history row equal in key, date, time (NULL equals
    NULL) and price."""
    s = staged.select(*CHANGE_COLUMNS).alias("s")
    h = history.select(*CHANGE_COLUMNS).distinct().alias("h")
    cond = None
    for c in CHANGE_COLUMNS:
        term = F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}"))
        cond = term if cond is None else cond & term
    return s.join(h, cond, "left_anti").distinct()


def new_station_rows(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged changes of (station, fuel) keys that history has never seen."""
    keys = history.select(*CHANGE_KEY).distinct()
    return staged.select(*CHANGE_COLUMNS).join(keys, CHANGE_KEY, "left_anti").distinct()


def high_water(history: DataFrame) -> DataFrame:
    """Latest (date, time) per key, NULL time as midnight."""
    return history.groupBy(*CHANGE_KEY).agg(F.max(change_order()).alias("hw"))


def rows_after_high_water(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged changes of known keys strictly later than the key's latest change."""
    return (staged.select(*CHANGE_COLUMNS).join(high_water(history), CHANGE_KEY, "inner")
            .filter(change_order() > F.col("hw"))
            .select(*CHANGE_COLUMNS).distinct())


def backfill_valid_time(history: DataFrame, staged: DataFrame,
                        since: str = config.BACKFILL_SINCE) -> DataFrame:
    """Fill a missing change time from feed rows with the same station, fuel, date
    and price (the earliest such time), for changes on or after ``since``.

    Only history rows that need a time take part in the join.
    """
    needs = F.col("valid_time").isNull() & (F.col("valid_from") >= F.lit(since).cast("date"))
    keys = ["station_id", "fuel", "valid_from", "price"]
    donor = (staged.filter(F.col("valid_time").isNotNull())
             .groupBy(*keys).agg(F.min("valid_time").alias("donor_time")))
    todo = history.filter(F.coalesce(needs, F.lit(False)))
    rest = history.filter(~F.coalesce(needs, F.lit(False)))
    filled = (todo.join(donor, keys, "left")
              .withColumn("valid_time", F.col("donor_time")).drop("donor_time"))
    return rest.select(*HISTORY_COLUMNS).unionByName(filled.select(*HISTORY_COLUMNS))


def daily_max_price(history: DataFrame) -> DataFrame:
    """Highest price per station, fuel and day, over rows without a time of day."""
    return (history.filter(F.col("valid_time").isNull())
            .groupBy("station_id", "fuel", "valid_from").agg(F.max("price").alias("max_price")))


def latest_price_slice(history: DataFrame, year: int | None = None) -> DataFrame:
    """All rows at the greatest load date (within ``year`` when given)."""
    h = history if year is None else history.filter(F.year("seen_on") == year)
    latest = h.select(F.max("seen_on")).scalar()
    return h.filter(F.col("seen_on") == latest)


def history_load_counts(history: DataFrame, grain: str = "day") -> DataFrame:
    """Rows and distinct stations per load day or month, to expose load gaps."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    period = F.col("seen_on") if grain == "day" else C.month_start("seen_on")
    return (history.filter(F.col("seen_on").isNotNull())
            .groupBy(period.alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("station_id").alias("stations")))


def add_event_timestamp(history: DataFrame) -> DataFrame:
    """Distinct change date and time with their timestamp (midnight for no time)."""
    return (history.select("valid_from", "valid_time").distinct()
            .withColumn("changed_at", C.event_timestamp("valid_from", "valid_time")))


def snapshot_history(history: DataFrame) -> DataFrame:
    """The comparison copy of history: every row, without the time of day."""
    return history.select("station_id", "fuel", "valid_from", "price", "seen_on")


def daily_price_panel(history: DataFrame, band=config.LIST_PRICE_BAND) -> DataFrame:
    """Dense daily list price per station and fuel.

    A day's own price is its last change (by time, NULL as midnight; ties by the
    higher price). Each own price is carried forward until the key's next change, and
    the last one through the latest change date in the table; the plausibility band
    applies after the carry, so a bad price blanks the days it covers. Changes, not
    days, are windowed: each change spans its days with one ``sequence``.
    """
    distinct = history.select(*CHANGE_COLUMNS).distinct()
    own = (distinct.groupBy(*CHANGE_KEY, "valid_from")
           .agg(F.max(F.struct(C.time_or_midnight("valid_time").alias("t"), F.col("price"))).alias("o"))
           .select(*CHANGE_KEY, "valid_from", F.col("o.price").alias("own_price")))
    last_day = distinct.select(F.max("valid_from")).scalar()
    w = Window.partitionBy(*CHANGE_KEY).orderBy("valid_from")
    spans = (own.withColumn("next_change", F.lead("valid_from").over(w))
             .withColumn("until", F.coalesce(F.date_sub("next_change", 1), last_day)))
    in_band = (F.col("own_price") > band[0]) & (F.col("own_price") < band[1])
    return (spans.withColumn("day", F.explode(F.sequence("valid_from", "until")))
            .select(*CHANGE_KEY, "day",
                    F.when(in_band, F.col("own_price")).alias("price"),
                    (F.col("day") == F.col("valid_from")).alias("changed")))


def price_asof(keys: DataFrame, history: DataFrame, band=config.LIST_PRICE_BAND) -> DataFrame:
    """List price in force on each (station_id, fuel, day) key, as the daily panel
    would give it, without building the panel: own changes and keys are merged per
    station and fuel and the last own price is carried to each key. Keys after the
    table's latest change date, or before the key's first change, get NULL.
    """
    distinct = history.select(*CHANGE_COLUMNS).distinct()
    own = (distinct.groupBy(*CHANGE_KEY, "valid_from")
           .agg(F.max(F.struct(C.time_or_midnight("valid_time").alias("t"), F.col("price"))).alias("o"))
           .select(*CHANGE_KEY, F.col("valid_from").alias("at"), F.lit(0).alias("kind"),
                   F.col("o.price").alias("own_price")))
    last_day = distinct.select(F.max("valid_from")).scalar()
    k = keys.select(*CHANGE_KEY, F.col("day").alias("at"), F.lit(1).alias("kind"),
                    F.lit(None).cast("double").alias("own_price")).distinct()
    w = (Window.partitionBy(*CHANGE_KEY).orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = own.unionByName(k).withColumn("carried", F.last("own_price", ignorenulls=True).over(w))
    in_band = (F.col("carried") > band[0]) & (F.col("carried") < band[1])
    return (merged.filter((F.col("kind") == 1))
            .select(*CHANGE_KEY, F.col("at").alias("day"),
                    F.when(in_band & (F.col("at") <= last_day), F.col("carried")).alias("price")))


def appendable_changes(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Feed changes to append to history, replaying snapshots in load order.

    ``staged`` has the change columns and ``load_date``. A change is appended when
    its key is new, or when its (date, time) is strictly later than the key's
    latest change in history and in every snapshot loaded on an earlier day. The
    same change seen on several days keeps the earliest load date. The result
    does not depend on how snapshots are split into batches, and replaying a batch
    appends nothing.
    """
    hw = high_water(history)
    s = staged.select(*CHANGE_COLUMNS, "load_date").withColumn("o", change_order())
    w = (Window.partitionBy(*CHANGE_KEY).orderBy(F.unix_date("load_date"))
         .rangeBetween(Window.unboundedPreceding, -1))
    with_prior = (s.join(hw, CHANGE_KEY, "left")
                  .withColumn("prior", F.max("o").over(w)))
    limit = F.when(F.col("prior").isNull(), F.col("hw")) \
        .when(F.col("hw").isNull(), F.col("prior")) \
        .otherwise(F.greatest("hw", "prior"))
    later = with_prior.filter(limit.isNull() | (F.col("o") > limit))
    return (later.groupBy(*CHANGE_COLUMNS).agg(F.min("load_date").alias("seen_on"))
            .select(*HISTORY_COLUMNS))


def reload_history_range(history: DataFrame, dump: DataFrame, start, end) -> DataFrame:
    """Repair [start, end] of history with the rows of an open-data dump in that range.

    ``start`` and ``end`` are dates, date text or date columns.
    """
    in_range = F.col("valid_from").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    keep = history.filter(~F.coalesce(in_range, F.lit(False)))
    return keep.select(*HISTORY_COLUMNS).unionByName(dump.filter(in_range).select(*HISTORY_COLUMNS))


def normalize_price_dump(dump: DataFrame, load_date, fuels=config.STATION_FEED_FUELS,
                         fuel_col: str = "combustible") -> DataFrame:
    """Conform a yearly open-data price dump to the change layout, keeping listed fuels.

    Dumps carry the station as ``id`` (or ``codigo`` in later years),
    ``fecha_actualizacion`` and ``precio``; later years add ``hora_actualizacion``.
    """
    id_col = "codigo" if "codigo" in dump.columns else "id"
    time = F.col("hora_actualizacion") if "hora_actualizacion" in dump.columns else F.lit(None)
    return (dump.select(F.lower(F.trim(F.col(id_col))).alias("station_id"),
                        F.upper(F.trim(F.col(fuel_col))).alias("fuel"),
                        C.parse_date_text("fecha_actualizacion").alias("valid_from"),
                        time.cast("string").alias("valid_time"),
                        F.trim(F.col("precio").cast("string")).try_cast("double").alias("price"))
            .filter(F.col("fuel").isin(list(fuels)) & F.col("price").isNotNull()
                    & F.col("station_id").isNotNull() & F.col("valid_from").isNotNull())
            .withColumn("seen_on", F.lit(load_date).cast("date")))


def rebuild_history(untimed: DataFrame, timed: DataFrame, load_date,
                    fuels=config.STATION_FEED_FUELS, feed: DataFrame | None = None) -> DataFrame:
    """Full rebuild of the price history from yearly dumps and the daily station feed.

    Years without a time of day keep each day's highest price per station and
    fuel. The timed year is then merged like a daily load: changes already loaded
    are dropped, changes of new keys are added, and known keys only take changes
    after their latest one. The rows of ``feed`` (flattened station snapshots) follow
    in load order, as the daily job appends them.
    """
    base = normalize_price_dump(untimed, load_date, fuels)
    daily = (daily_max_price(base.withColumn("valid_time", F.lit(None).cast("string")))
             .select("station_id", "fuel", "valid_from", F.lit(None).cast("string").alias("valid_time"),
                     F.col("max_price").alias("price"), F.lit(load_date).cast("date").alias("seen_on")))
    staged = drop_already_loaded(staged_changes(normalize_price_dump(timed, load_date, fuels)), daily)
    appended = (new_station_rows(staged, daily).unionByName(rows_after_high_water(staged, daily))
                .distinct().withColumn("seen_on", F.lit(load_date).cast("date")))
    dumps = daily.select(*HISTORY_COLUMNS).unionByName(appended.select(*HISTORY_COLUMNS))
    if feed is None:
        return dumps
    dumps = materialize(dumps, "history-dumps")
    return dumps.unionByName(appendable_changes(feed, dumps))
