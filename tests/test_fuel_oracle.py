"""Fuel and price-history jobs against their reference SQL on the sf0.01 tables."""

import pytest

from oracle import compare_with_sql
from pricewatch.plans import fuel, fuel_sql

CASES = [
    ("flatten_station_feed", fuel_sql.FLATTEN_STATION_FEED_SQL),
    ("unpivot_station_prices", fuel_sql.UNPIVOT_STATION_PRICES_SQL),
    ("drop_unpriced", fuel_sql.DROP_UNPRICED_SQL),
    ("add_date_keys", fuel_sql.ADD_DATE_KEYS_SQL),
    ("daily_max_price", fuel_sql.DAILY_MAX_PRICE_SQL),
    ("latest_price_slice", fuel_sql.LATEST_PRICE_SLICE_SQL),
    ("history_load_counts", fuel_sql.HISTORY_LOAD_COUNTS_SQL),
    ("add_event_timestamp", fuel_sql.ADD_EVENT_TIMESTAMP_SQL),
    ("drop_already_loaded", fuel_sql.DROP_ALREADY_LOADED_SQL),
    ("new_station_rows", fuel_sql.NEW_STATION_ROWS_SQL),
    ("rows_after_high_water", fuel_sql.ROWS_AFTER_HIGH_WATER_SQL),
    ("backfill_valid_time", fuel_sql.BACKFILL_VALID_TIME_SQL),
    ("merge_price_intervals", fuel_sql.MERGE_PRICE_INTERVALS_SQL),
    ("snapshot_history", fuel_sql.SNAPSHOT_HISTORY_SQL),
    ("daily_price_panel", fuel_sql.DAILY_PRICE_PANEL_SQL),
    ("normalize_fuel_statements", fuel_sql.NORMALIZE_FUEL_STATEMENTS_SQL),
    ("clean_numeric_text", fuel_sql.CLEAN_NUMERIC_TEXT_SQL),
    ("parse_statement_dates", fuel_sql.PARSE_STATEMENT_DATES_SQL),
    ("normalize_tax_ids", fuel_sql.NORMALIZE_TAX_IDS_SQL),
    ("station_match_coverage", fuel_sql.STATION_MATCH_COVERAGE_SQL),
    ("fuel_monthly_savings", fuel_sql.FUEL_MONTHLY_SAVINGS_SQL),
    ("fuel_line_savings", fuel_sql.FUEL_LINE_SAVINGS_SQL),
    ("fuel_line_ids", fuel_sql.FUEL_LINE_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, duck, name, sql):
    compare_with_sql(getattr(fuel, name)(spark, base), duck, sql, label=name)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_supplier_b_statements_at_larger_scale(spark, scale):
    """Supplier B rows (local number and date formats) appear from sf0.1 on."""
    from oracle import data_dir, duck_connection
    b = data_dir(scale)
    con = duck_connection(b)
    for name in ("normalize_fuel_statements", "clean_numeric_text", "parse_statement_dates",
                 "fuel_monthly_savings"):
        compare_with_sql(getattr(fuel, name)(spark, b), con,
                         getattr(fuel_sql, name.upper() + "_SQL"), label=name)
