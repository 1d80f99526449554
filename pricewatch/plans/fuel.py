"""Fuel jobs over a folder of tables: station feed, price history maintenance, the
daily list-price panel and the monthly fuel savings ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import fuel as FU
from pricewatch.operators import history as H
from pricewatch.operators import intervals as IV
from pricewatch.session import fresh_path, read_table
from pricewatch.sources import drifting, files


def station_feed(spark: SparkSession, base: str) -> DataFrame:
    return H.flatten_station_feed(read_table(spark, base, "station_snapshots"))


def price_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_history")


# ---------------------------------------------------------------- station feed

def flatten_station_feed(spark: SparkSession, base: str) -> DataFrame:
    """One row per station snapshot and fuel, with its own change date and time."""
    return station_feed(spark, base)


def unpivot_station_prices(spark: SparkSession, base: str) -> DataFrame:
    """Wide station price columns turned into (snapshot, fuel, price) rows."""
    wide = H.station_price_columns(read_table(spark, base, "station_snapshots"))
    return H.unpivot_prices(wide).select("snapshot_id", "fuel", "price")


def drop_unpriced(spark: SparkSession, base: str) -> DataFrame:
    """Station snapshots with at least one fuel price."""
    return H.drop_unpriced(read_table(spark, base, "station_snapshots")).select(
        "snapshot_id", "load_date")


def add_date_keys(spark: SparkSession, base: str) -> DataFrame:
    """Day, month and snapshot keys of station feed rows."""
    return H.add_date_keys(station_feed(spark, base))


# ---------------------------------------------------------------- history

def daily_max_price(spark: SparkSession, base: str) -> DataFrame:
    """Highest price per station, fuel and day, for rows without a time of day."""
    return H.daily_max_price(price_history(spark, base))


def latest_price_slice(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """History rows at the latest load date."""
    return H.latest_price_slice(price_history(spark, base), year).select(*H.HISTORY_COLUMNS)


def history_load_counts(spark: SparkSession, base: str, grain: str = "day") -> DataFrame:
    """Rows loaded per day (or month) of the price history."""
    return H.history_load_counts(price_history(spark, base), grain)


def add_event_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Change date and time combined into one timestamp."""
    return H.add_event_timestamp(price_history(spark, base))


def drop_already_loaded(spark: SparkSession, base: str) -> DataFrame:
    """Staged feed rows not already in history."""
    return H.drop_already_loaded(H.staged_changes(station_feed(spark, base)),
                                 price_history(spark, base))


def new_station_rows(spark: SparkSession, base: str) -> DataFrame:
    """Staged feed rows of stations and fuels new to history."""
    return H.new_station_rows(H.staged_changes(station_feed(spark, base)),
                              price_history(spark, base))


def rows_after_high_water(spark: SparkSession, base: str) -> DataFrame:
    """Staged feed rows newer than the key's latest change in history."""
    return H.rows_after_high_water(H.staged_changes(station_feed(spark, base)),
                                   price_history(spark, base))


def backfill_valid_time(spark: SparkSession, base: str,
                        since: str = config.BACKFILL_SINCE) -> DataFrame:
    """History with missing change times filled from matching feed rows."""
    return H.backfill_valid_time(price_history(spark, base),
                                 H.staged_changes(station_feed(spark, base)), since)


def merge_price_intervals(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Type-2 price intervals, stored under ``target`` and extended by each load of snapshots.

    What has landed is merged in two loads, a backlog and the days since; a rerun with the
    same ``target`` merges only load dates that are new.
    """
    target = target or fresh_path(spark, "price-intervals")
    flat = station_feed(spark, base)
    backlog = flat.select(F.percentile_approx("load_date", 0.9)).scalar()
    IV.merge_snapshots(flat.filter(F.col("load_date") <= backlog), target)
    IV.merge_snapshots(flat, target)
    return IV.read_intervals(spark, target)


def snapshot_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace the comparison copy of history (without time) and read it back."""
    target = target or fresh_path(spark, "history-copy")
    files.replace_table(H.snapshot_history(price_history(spark, base)), target)
    return spark.read.parquet(target)


def daily_price_panel(spark: SparkSession, base: str) -> DataFrame:
    """Dense daily list price per station and fuel."""
    return H.daily_price_panel(price_history(spark, base))


# ---------------------------------------------------------------- statements and ledger

def statements(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fuel_statements")


def normalize_fuel_statements(spark: SparkSession, base: str) -> DataFrame:
    """Both suppliers' statements in one typed layout."""
    return FU.normalize_fuel_statements(statements(spark, base))


def load_statement_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Purchases in a folder of supplier statement files, whose headers and columns drift.

    Stores under ``target`` (a fresh folder by default) the files that lack a column, with what
    they lack. A file without discounts has none.
    """
    rows, rejected = drifting.scan_drifting_text(spark, folder, config.STATEMENT_COLUMNS, config.STATEMENT_HEADERS,
                                                 optional=["discount_text"])
    files.replace_table(rejected, f"{target or fresh_path(spark, 'statement-files')}/rejected_files")
    return FU.union_fuel_statements([FU.normalize_fuel_statements(rows)])


def clean_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    """Statement amounts and volumes read from locale text."""
    return FU.clean_numeric_text(statements(spark, base))


def parse_statement_dates(spark: SparkSession, base: str) -> DataFrame:
    """Statement dates read from any of four layouts."""
    return FU.parse_statement_dates(statements(spark, base))


def normalize_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """Supplier tax ids in the dotted form."""
    return FU.normalize_tax_ids(statements(spark, base))


def station_match_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per month, purchase lines and spend mapped to a regulator station."""
    return FU.station_match_coverage(FU.normalize_fuel_statements(statements(spark, base)),
                                     read_table(spark, base, "station_crosswalk"))


def fuel_ledger(spark: SparkSession, base: str) -> DataFrame:
    return FU.fuel_ledger(statements(spark, base), read_table(spark, base, "station_crosswalk"),
                          price_history(spark, base))


def station_price_asof(spark: SparkSession, base: str) -> DataFrame:
    """List price in force for each fuel purchase's station, fuel and day.

    The same price the daily panel gives for that day, found by merging each
    station and fuel's own changes with its purchase days, so no dense daily panel
    is built: the work grows with changes plus purchases, not stations x days.
    """
    matched = FU.matched_purchases(statements(spark, base), read_table(spark, base, "station_crosswalk"))
    return H.price_asof(FU.purchase_keys(matched), price_history(spark, base)).select(
        "station_id", "fuel", "day", "price")


def fuel_monthly_savings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Fuel savings ledger: card purchases against the station's list price.

    Stores the ledger and the station match coverage by month under ``target`` (a fresh
    folder by default) and returns the stored ledger; a rerun replaces only its months.
    """
    target = target or fresh_path(spark, "fuel-savings")
    files.store_by_period(station_match_coverage(spark, base), f"{target}/station_match_coverage", "month")
    return files.store_by_period(fuel_ledger(spark, base).select(*FU.LEDGER_COLUMNS),
                                 f"{target}/ledger", "month")


def fuel_line_savings(spark: SparkSession, base: str) -> DataFrame:
    """Paid price, rounded discount, saving and rate of each fuel purchase."""
    return fuel_ledger(spark, base).select("source_file", "station_id", "txn_date", "fuel", "kind",
                                           "paid", "discount", "saving_amount", "saving_rate")


def fuel_line_ids(spark: SparkSession, base: str) -> DataFrame:
    """Sequential ids of fuel ledger lines."""
    return FU.fuel_line_ids(fuel_ledger(spark, base)).select(
        "line_no", "month", "txn_date", "station_id", "fuel", "litres", "amount")


# ---------------------------------------------------------------- incremental history

def fuel_price_history_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Price history after merging every landed station snapshot with the stream.

    The snapshots are archived by load date into the landing folder, the history
    table starts as a copy of the given history, and the streaming query merges
    everything that has landed (``availableNow``) before it stops.
    """
    from pricewatch.streaming import price_history as S
    work = work or fresh_path(spark, "price-history-stream")
    landing, history, checkpoint = (f"{work}/landing", f"{work}/history", f"{work}/checkpoint")
    S.seed_history(price_history(spark, base), history)
    S.land_snapshots(read_table(spark, base, "station_snapshots"), landing)
    S.run_until_caught_up(S.stream_price_history(spark, landing, history, checkpoint))
    return S.read_history(spark, history)


def archive_raw_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Raw station payloads archived by load date, read back unchanged."""
    from pricewatch.streaming import price_history as S
    target = target or fresh_path(spark, "station-archive")
    S.land_snapshots(read_table(spark, base, "station_snapshots"), target)
    return spark.read.parquet(target).select("snapshot_id", "load_date", "body")
