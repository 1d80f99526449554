"""What the jobs store beside their result, and what a rerun replaces."""

import datetime

from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark
from pricewatch.operators import goods as G
from pricewatch.operators import quotes as Q
from pricewatch.plans import fuel, goods
from pricewatch.sources import files


def same(found, expected, label):
    assert_same_rows(rows_of_spark(found, expected.columns), rows_of_spark(expected, expected.columns), label=label)


def test_rerun_replaces_only_its_periods(spark, tmp_path):
    target = str(tmp_path / "table")
    days = [datetime.date(2024, 1, 1), datetime.date(2024, 2, 1), None]
    files.store_by_period(spark.createDataFrame([(d, "old") for d in days], "month date, v string"), target, "month")
    again = spark.createDataFrame([(days[1], "new"), (days[1], "newer")], "month date, v string")
    found = files.store_by_period(again, target, "month")
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [(days[0], "old"), (days[1], "new"), (days[1], "newer"), (None, "old")], "month date, v string").collect()))


def test_empty_result_is_stored(spark, tmp_path):
    empty = spark.createDataFrame([], "month date, v string")
    found = files.store_by_period(empty, str(tmp_path / "table"), "month")
    assert found.count() == 0 and found.columns == ["month", "v"]


def test_goods_job_stores_its_lists(spark, base, tmp_path):
    target = str(tmp_path)
    ledger = goods.goods_weekly_savings(spark, base, target)
    same(ledger, goods.goods_ledger(spark, base), "ledger")
    same(spark.read.parquet(f"{target}/weekly_summary"), G.weekly_savings_summary(ledger), "summary")
    same(spark.read.parquet(f"{target}/overpriced_products"), G.overpriced_products(ledger), "overpriced")
    same(spark.read.parquet(f"{target}/suspicious_products"), G.suspicious_savings(ledger), "suspicious")
    weeks = spark.read.parquet(f"{target}/ledger").filter("report_week < order_date or report_week > order_date + 6")
    assert weeks.count() == 0
    before = ledger.count()
    assert goods.goods_weekly_savings(spark, base, target).count() == before


def test_quote_cleaning_stores_review_and_funnel(spark, base, tmp_path):
    clean = goods.clean_shop_quotes(spark, base, target=str(tmp_path))
    funnel = {r["stage"]: r["n"] for r in spark.read.parquet(f"{tmp_path}/cleaning_funnel")
              .groupBy("stage").agg(F.sum("rows").alias("n")).collect()}
    review = spark.read.parquet(f"{tmp_path}/review_quotes")
    assert funnel["kept"] == clean.count() and funnel["outliers"] == review.count() > 0
    assert sum(funnel.values()) == goods.scan_quote_files(spark, base).count()
    outside = review.groupBy("report_date", "product_code").agg(
        F.min("deviation").alias("lo"), F.max("deviation").alias("hi"))
    assert outside.filter("lo >= -70 and hi <= 70").count() == 0


def test_bundle_and_accessory_prices_count_before_the_outlier_rule(spark):
    # Made-up quotes: product 1 comes in two parts, product 2 needs accessory 3.
    prices = [(1, "a", 10.0), (1, "b", 90.0), (2, "a", 100.0), (3, "a", 20.0), (3, "b", 40.0)]
    quotes = spark.createDataFrame(
        [(p, 1, "c", datetime.datetime(2024, 1, 7), "shop", url, price, "x 07-01-2024.xlsx") for p, url, price in prices],
        "product_code long, store_id long, category string, captured_at timestamp_ntz, store_name string, "
        "product_url string, price double, source_file string")
    pairs = spark.createDataFrame([(2, 3)], "parent_code long, accessory_code long")
    scanned = Q.scan_quote_files(quotes)
    with_parts = Q.clean_quotes(scanned, bundles=[1], accessories=pairs)
    assert sorted((r.product_code, r.price) for r in with_parts.collect()) == [
        (1, 100.0), (1, 100.0), (2, 130.0), (3, 20.0), (3, 40.0)]
    assert 1 not in {r.product_code for r in Q.clean_quotes(scanned).collect()}
