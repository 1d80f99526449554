"""Bottled-gas jobs over a folder of tables: the price feed, weekly benchmarks and
their forecast, and the monthly gas savings ledger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.functions import columns as C
from pricewatch.operators import forecast as FC
from pricewatch.operators import gas as GA
from pricewatch.plans.goods import order_lines
from pricewatch.session import fresh_path, read_table
from pricewatch.sources import drifting, files


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gas_feed")


def gas_quotes(spark: SparkSession, base: str) -> DataFrame:
    return GA.normalize_gas_quotes(GA.flatten_gas_feed(feed(spark, base)))


def weekly_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return GA.gas_weekly_benchmark(gas_quotes(spark, base))


def flatten_gas_feed(spark: SparkSession, base: str) -> DataFrame:
    """One row per gas offer with its company fields."""
    return GA.flatten_gas_feed(feed(spark, base)).select(*GA.FLAT_COLUMNS)


def normalize_gas_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Liquefied-gas cylinder offers with clean brand, model, region and week."""
    return gas_quotes(spark, base).select(*GA.QUOTE_COLUMNS)


def gas_weekly_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Weekly market price per brand, cylinder size and region."""
    return weekly_benchmark(spark, base)


def gas_line_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Gas order lines with their catalogue product's kind, brand, model and region."""
    return GA.gas_line_attributes(order_lines(spark, base, names=False),
                                  read_table(spark, base, "gas_catalogue"))


def gas_ledger(spark: SparkSession, base: str, discount: float = 0.0,
               lines: DataFrame | None = None) -> DataFrame:
    lines = order_lines(spark, base, names=False) if lines is None else lines
    return GA.gas_ledger(lines, read_table(spark, base, "gas_catalogue"),
                         weekly_benchmark(spark, base), discount)


def gas_monthly_savings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Gas savings ledger: cylinder lines against the weekly regional market price.

    Stores the ledger by month under ``target`` (a fresh folder by default) and returns
    the stored rows; a rerun replaces only its months.
    """
    ledger = gas_ledger(spark, base).withColumn("month", C.month_start("order_date"))
    return files.store_by_period(ledger, target or fresh_path(spark, "gas-savings"), "month").drop("month")


def stack_monthly_ledgers(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Gas ledgers stored by month in changing layouts, stacked on the columns they share.

    Takes lines from ``start`` through ``end``. Stores the unreadable files' names and errors
    under ``target`` (a fresh folder by default).
    """
    rows, unreadable = drifting.stack_ledgers(spark, folder, GA.LEDGER_TYPES, start=start, end=end)
    files.replace_table(unreadable, f"{target or fresh_path(spark, 'ledger-files')}/unreadable_files")
    return rows


def gas_savings_with_forecast(spark: SparkSession, base: str, discount: float = 0.0) -> DataFrame:
    """Gas savings ledger priced with projected benchmarks where a week has no quote.

    Each series' weekly prices are projected through the last week with a gas
    order line, so lines of weeks without quotes (gaps, or months after the feed
    ends) are priced too. ``benchmark_source`` tells whether a line's benchmark
    was observed or projected; it is NULL for lines whose brand, size and region
    have no series at all.
    """
    lines = order_lines(spark, base, names=False)
    # The last order week, as a scalar subquery evaluated with the plan.
    through = GA.gas_lines(lines).select(F.max(F.trunc("order_date", "week"))).scalar()
    projected = FC.gas_benchmark_forecast(weekly_benchmark(spark, base), through)
    bench = projected.select("brand", "model", "region", "week", F.col("price").alias("mean_price"),
                             F.col("source").alias("benchmark_source"))
    return GA.gas_ledger(lines, read_table(spark, base, "gas_catalogue"), bench, discount,
                         keep=["benchmark_source"])


def gas_line_savings(spark: SparkSession, base: str, discount: float = 0.0) -> DataFrame:
    """Gas saving rate and amount, with an optional discount off the benchmark."""
    return gas_ledger(spark, base, discount).select("item_id", "saving_rate", "saving_amount")


def gas_savings_by_size(spark: SparkSession, base: str) -> DataFrame:
    """Per region and cylinder size: weighted rate, saving, spend, mean prices."""
    return GA.gas_savings_by_size(gas_ledger(spark, base))


def gas_price_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of gas prices per region and size."""
    return GA.price_box_stats(gas_quotes(spark, base))


def new_gas_rows(spark: SparkSession, base: str, month: str | None = None) -> DataFrame:
    """Offers of a month's dump that were not in the month before."""
    return GA.new_gas_rows(GA.flatten_gas_feed(feed(spark, base)), month)


def gas_benchmark_forecast(spark: SparkSession, base: str, through: str | None = None) -> DataFrame:
    """Weekly gas benchmarks with projections past each series' last observed week."""
    return FC.gas_benchmark_forecast(weekly_benchmark(spark, base), through)


def gas_price_models(spark: SparkSession, base: str) -> DataFrame:
    """The ARIMA model chosen for each weekly gas price series."""
    return FC.gas_price_models(weekly_benchmark(spark, base))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


HISTORY_SCHEMA = ("company_id string, brand string, gas_type string, size int, unit string, "
                  "commune_id string, region string, price int, valid_date date")


def load_gas_history(raw_feed: DataFrame, history_path: str, archive_path: str) -> int:
    """Archive each fetch by date and append its offers not yet in the history.

    New rows are staged in a fresh folder under the shared folder first, so the
    history is never read and appended in one plan. Returns the number of rows
    appended; rerunning over the same fetches appends nothing.
    """
    spark = raw_feed.sparkSession
    files.archive_raw_feed(raw_feed.withColumn("fetch_date", F.to_date("fetched_at")),
                           archive_path, "fetch_date")
    rows = GA.gas_history_rows(GA.flatten_gas_feed(raw_feed))
    existing = read_or_empty(spark, history_path, HISTORY_SCHEMA)
    new_rows = GA.rows_not_in(rows, existing).select(*GA.HISTORY_COLUMNS)
    staged_path = fresh_path(spark, "gas-history-staged")
    new_rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    files.append_table(staged, history_path)
    return staged.count()


def gas_price_history_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Gas price history after loading every fetch (offers never loaded twice)."""
    target = target or fresh_path(spark, "gas-history")
    load_gas_history(feed(spark, base), target + "/history", target + "/archive")
    return spark.read.parquet(target + "/history")


def gas_price_history_evolve(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Recreate the gas history with an added nullable column; old rows read NULL.

    Offers of every fetch but the latest are written in the old layout; the latest
    fetch's offers are appended with the new ``loaded_on`` column, and the table is
    read back with schema merging, so older rows read NULL in it.
    """
    target = target or fresh_path(spark, "gas-history-evolve")
    rows = GA.gas_history_rows(GA.flatten_gas_feed(feed(spark, base)))
    latest = rows.select(F.max("valid_date")).scalar()
    files.replace_table(rows.filter(F.col("valid_date") < latest), target)
    newer = rows.filter(F.col("valid_date") == latest).withColumn("loaded_on", F.current_date())
    files.append_table(newer, target)
    return files.evolve_table(spark, target, "loaded_on", "date")
