"""Goods jobs against their reference SQL on the sf0.01 tables."""

import pytest

from oracle import compare_with_sql
from pricewatch.plans import goods, goods_sql

CASES = [
    ("scan_quote_files", goods_sql.SCAN_QUOTE_FILES_SQL),
    ("drop_exact_duplicates", goods_sql.DROP_EXACT_DUPLICATES_SQL),
    ("keep_one_capture", goods_sql.KEEP_ONE_CAPTURE_SQL),
    ("filter_valid_quotes", goods_sql.FILTER_VALID_QUOTES_SQL),
    ("quarantine_outliers", goods_sql.QUARANTINE_OUTLIERS_SQL),
    ("clean_shop_quotes", goods_sql.CLEAN_SHOP_QUOTES_SQL),
    ("cleaning_funnel", goods_sql.CLEANING_FUNNEL_SQL),
    ("product_benchmark", goods_sql.PRODUCT_BENCHMARK_SQL),
    ("quote_profile", goods_sql.QUOTE_PROFILE_SQL),
    ("first_seen_products", goods_sql.FIRST_SEEN_PRODUCTS_SQL),
    ("reports_per_category", goods_sql.REPORTS_PER_CATEGORY_SQL),
    ("recode_categories", goods_sql.RECODE_CATEGORIES_SQL),
    ("eligible_order_lines", goods_sql.ELIGIBLE_ORDER_LINES_SQL),
    ("extract_product_ids", goods_sql.EXTRACT_PRODUCT_IDS_SQL),
    ("convert_currency_asof", goods_sql.CONVERT_CURRENCY_ASOF_SQL),
    ("exclude_products", goods_sql.EXCLUDE_PRODUCTS_SQL),
    ("assign_report_week", goods_sql.ASSIGN_REPORT_WEEK_SQL),
    ("spend_by_tender", goods_sql.SPEND_BY_TENDER_SQL),
    ("top80_product_flags", goods_sql.TOP80_PRODUCT_FLAGS_SQL),
    ("goods_weekly_savings", goods_sql.GOODS_WEEKLY_SAVINGS_SQL),
    ("goods_line_savings", goods_sql.GOODS_LINE_SAVINGS_SQL),
    ("filter_band", goods_sql.FILTER_BAND_SQL),
    ("weekly_savings_summary", goods_sql.WEEKLY_SAVINGS_SUMMARY_SQL),
    ("overpriced_products", goods_sql.OVERPRICED_PRODUCTS_SQL),
    ("suspicious_savings", goods_sql.SUSPICIOUS_SAVINGS_SQL),
    ("overpriced_product_quotes", goods_sql.OVERPRICED_PRODUCT_QUOTES_SQL),
    ("unmonitored_products", goods_sql.UNMONITORED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, duck, name, sql):
    compare_with_sql(getattr(goods, name)(spark, base), duck, sql, label=name)
