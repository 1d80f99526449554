"""Goods jobs over a folder of tables: quote cleaning, order lines and the weekly
savings ledger with its summaries and review lists.

Each function takes a session and the folder holding the tables. Jobs that store
results take a ``target`` folder (a fresh one by default) and return the stored rows;
a rerun with the same target replaces only the periods it computes. Quotes and order
lines that a job reads several times are written once when it is called.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import goods as G
from pricewatch.operators import orders as O
from pricewatch.operators import quotes as Q
from pricewatch.functions import columns as C
from pricewatch.session import fresh_path, materialize, read_table
from pricewatch.sources import files

SCAN_COLUMNS = ["product_code", "store_id", "category", "captured_at", "store_name", "price",
                "source_file", "report_date"]
CLEAN_COLUMNS = ["report_date", "product_code", "store_id", "category", "product_url",
                 "captured_at", "price"]


# ---------------------------------------------------------------- quotes

def scanned_quotes(spark: SparkSession, base: str) -> DataFrame:
    return Q.scan_quote_files(read_table(spark, base, "shop_quotes"))


def tagged_quotes(spark: SparkSession, base: str, blocked: Iterable[str] = ()) -> DataFrame:
    return Q.tag_cleaning_stages(scanned_quotes(spark, base), blocked=blocked)


def clean_quotes(spark: SparkSession, base: str, blocked: Iterable[str] = ()) -> DataFrame:
    return Q.clean_quotes(scanned_quotes(spark, base), blocked=blocked)


def scan_quote_files(spark: SparkSession, base: str) -> DataFrame:
    """Weekly quote files stacked, lock files skipped, tagged with the report date."""
    return scanned_quotes(spark, base).select(*SCAN_COLUMNS)


def drop_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Whole-row distinct of the quote capture table."""
    return Q.drop_exact_duplicates(read_table(spark, base, "shop_quotes"))


def keep_one_capture(spark: SparkSession, base: str, keep: str = "first") -> DataFrame:
    """One capture per product, shop and link in each report: earliest or latest."""
    return Q.keep_one_capture(scanned_quotes(spark, base), keep)


def filter_valid_quotes(spark: SparkSession, base: str, blocked: Iterable[str] = ()) -> DataFrame:
    """Quotes with a positive price from a named, non-blocked shop."""
    return (Q.filter_valid_quotes(read_table(spark, base, "shop_quotes"), blocked)
            .select("product_code", "store_id", "store_name", "captured_at", "price", "source_file"))


def quarantine_outliers(spark: SparkSession, base: str, lo: float = config.OUTLIER_LIMITS[0],
                        hi: float = config.OUTLIER_LIMITS[1]) -> DataFrame:
    """Quotes after dedup, capture choice and validity, flagged for review by product-week."""
    tagged = Q.tag_cleaning_stages(scanned_quotes(spark, base), limits=(lo, hi))
    survivors = tagged.filter(F.col("stage").isin("kept", "outliers"))
    return (survivors.select("report_date", "product_code", "store_id", "product_url", "price",
                             "mean_price", "deviation",
                             (F.col("stage") == "outliers").alias("review")))


def clean_shop_quotes(spark: SparkSession, base: str, blocked: Iterable[str] = (),
                      target: str | None = None) -> DataFrame:
    """Weekly quote cleaning; returns the rows that survive every stage.

    Stores the quotes sent to review (``review_quotes``, by report) and the rows each
    stage removed (``cleaning_funnel``).
    """
    target = target or fresh_path(spark, "clean-quotes")
    tagged = tagged_quotes(spark, base, blocked)
    store_review_quotes(tagged, target)
    files.store_by_period(Q.cleaning_funnel(tagged), f"{target}/cleaning_funnel", "report_date")
    return Q.clean_quotes_from_stages(tagged).select(*CLEAN_COLUMNS)


def store_review_quotes(tagged: DataFrame, target: str) -> DataFrame:
    """Store the quotes sent to review by the outlier rule, with their deviation."""
    review = Q.review_quotes_from_stages(tagged).select(
        "report_date", "product_code", "store_id", "product_url", "captured_at", "price",
        "mean_price", "deviation")
    return files.store_by_period(review, f"{target}/review_quotes", "report_date")


def cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows each cleaning stage removes, per weekly report."""
    return Q.cleaning_funnel(tagged_quotes(spark, base))


def product_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Market benchmark per product and report: mean clean price and distinct shops."""
    return Q.product_benchmark(clean_quotes(spark, base)).select(
        "report_date", "product_code", "category", "benchmark", "n_sources")


def quote_profile(spark: SparkSession, base: str) -> DataFrame:
    """Before cleaning: distinct products and quotes per product, per category and report."""
    return Q.quote_profile(scanned_quotes(spark, base))


def first_seen_products(spark: SparkSession, base: str) -> DataFrame:
    """Products first quoted in each report and category."""
    return Q.first_seen_products(scanned_quotes(spark, base))


def reports_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Weekly reports in which each quote category appears."""
    return Q.reports_per_category(scanned_quotes(spark, base))


def recode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Drifting category spellings mapped to one label."""
    return Q.recode_categories(read_table(spark, base, "shop_quotes"))


# ---------------------------------------------------------------- orders

def order_lines(spark: SparkSession, base: str, names: bool = True) -> DataFrame:
    """Eligible order lines; ``names`` adds the buyer and seller names."""
    return O.eligible_order_lines(read_table(spark, base, "order_headers"),
                                  read_table(spark, base, "order_items"),
                                  read_table(spark, base, "organizations") if names else None,
                                  read_table(spark, base, "exchange_rates"))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Eligible lines computed once and written as a table in the shared folder.

    Ledgers read the lines several times (goods lines, Pareto spend, gas lines,
    spend totals); scanning the written table, with only the columns each reader
    needs, is cheaper than repeating the item-header join, and the table survives
    a lost executor.
    """
    return materialize(order_lines(spark, base, names=False), "order-lines")


def eligible_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Framework order lines of accepted orders, priced in pesos."""
    return order_lines(spark, base)


def extract_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Product id parsed from each order item description."""
    return read_table(spark, base, "order_items").select(
        "item_id", C.product_id_from_text("description").alias("product_id"))


def convert_currency_asof(spark: SparkSession, base: str) -> DataFrame:
    """Exchange rate in force for each distinct non-peso currency and order date."""
    return O.convert_currency_asof(read_table(spark, base, "order_headers"),
                                   read_table(spark, base, "exchange_rates"))


def exclude_products(spark: SparkSession, base: str, ids: Iterable[int] = ()) -> DataFrame:
    """Order lines without the listed service products; unknown products stay."""
    return O.exclude_products(order_lines(spark, base, names=False), ids).select("item_id", "product_id")


def assign_report_week(spark: SparkSession, base: str) -> DataFrame:
    """Report date, week and month of each order."""
    return O.assign_report_week(read_table(spark, base, "order_headers"))


def spend_by_tender(spark: SparkSession, base: str, excluded: Iterable[str] = ()) -> DataFrame:
    """Framework spend per month and tender, largest first."""
    return O.spend_by_tender(order_lines(spark, base, names=False), excluded).orderBy(
        F.col("spend").desc_nulls_last(), "month", F.col("tender_id").asc_nulls_last())


def top80_product_flags(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Monthly Pareto flags over each agreement's trailing six-month spend, stored by period."""
    return files.store_by_period(G.top80_product_flags(shared_lines(spark, base)),
                                 target or fresh_path(spark, "top80-products"), "period")


# ---------------------------------------------------------------- ledger

def goods_lines(lines: DataFrame, gas_agreement: int = config.GAS_AGREEMENT_ID) -> DataFrame:
    """Lines priced by the goods flow: every agreement but the gas one."""
    return lines.filter(~F.col("agreement_id").eqNullSafe(F.lit(gas_agreement)))


def goods_ledger_from(lines: DataFrame, scanned: DataFrame, clean: DataFrame) -> DataFrame:
    bench = Q.product_benchmark(clean)
    food = Q.food_products(scanned)
    flags = G.top80_product_flags(lines)
    return G.goods_ledger(goods_lines(lines), bench, food, flags)


def goods_ledger(spark: SparkSession, base: str, lines: DataFrame | None = None) -> DataFrame:
    """Goods lines priced against cleaned shop quotes, not stored."""
    scanned = scanned_quotes(spark, base)
    lines = shared_lines(spark, base) if lines is None else lines
    return goods_ledger_from(lines, scanned, Q.clean_quotes(scanned))


def goods_weekly_savings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Weekly goods savings ledger: lines priced against cleaned shop quotes.

    Stores the ledger by report week, and with it the quotes sent to review, the
    overpriced and suspicious products and the weekly summary per agreement.
    """
    target = target or fresh_path(spark, "goods-savings")
    tagged = tagged_quotes(spark, base)
    store_review_quotes(tagged, target)
    ledger = goods_ledger_from(shared_lines(spark, base), scanned_quotes(spark, base),
                               Q.clean_quotes_from_stages(tagged))
    stored = files.store_by_period(ledger.withColumn("report_week", C.sunday_ending_week("order_date")),
                                   f"{target}/ledger", "report_week").drop("report_week")
    files.replace_table(G.overpriced_products(stored), f"{target}/overpriced_products")
    files.replace_table(G.suspicious_savings(stored), f"{target}/suspicious_products")
    files.replace_table(G.weekly_savings_summary(stored), f"{target}/weekly_summary")
    return stored


def goods_line_savings(spark: SparkSession, base: str) -> DataFrame:
    """Unit price with VAT, saving rate and amount of each goods line."""
    return goods_ledger(spark, base).select("item_id", "unit_price", "saving_rate", "saving_amount")


def filter_band(spark: SparkSession, base: str, lo: float = config.WEEKLY_RATE_BAND[0],
                hi: float = config.WEEKLY_RATE_BAND[1], inclusive: bool = False) -> DataFrame:
    """Goods lines whose saving rate lies in the plausibility band."""
    return G.filter_band(goods_ledger(spark, base), lo, hi, inclusive).select(
        "item_id", "saving_rate")


def weekly_savings_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per week and agreement: in-band savings with coverage of all spend."""
    return G.weekly_savings_summary(goods_ledger(spark, base))


def overpriced_products(spark: SparkSession, base: str) -> DataFrame:
    """Products bought above their benchmark, worst first."""
    return G.overpriced_products(goods_ledger(spark, base)).orderBy(
        F.col("rate").asc_nulls_last(), "agreement_id", "product_id")


def suspicious_savings(spark: SparkSession, base: str,
                       limit: float = config.SUSPICIOUS_RATE) -> DataFrame:
    """Products whose saving looks too good to be true."""
    return G.suspicious_savings(goods_ledger(spark, base), limit).orderBy(
        F.col("rate").desc_nulls_last(), "agreement_id", "product_id")


def overpriced_product_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Clean quotes behind each overpriced product's benchmark."""
    scanned = scanned_quotes(spark, base)
    clean = Q.clean_quotes(scanned)
    ledger = goods_ledger_from(shared_lines(spark, base), scanned, clean)
    return G.overpriced_product_quotes(clean, G.overpriced_products(ledger)).select(
        "report_date", "product_code", "store_id", "product_url", "captured_at", "price")


def unmonitored_products(spark: SparkSession, base: str) -> DataFrame:
    """Products per agreement by benchmark presence and Pareto flag."""
    return G.unmonitored_products(goods_ledger(spark, base))
