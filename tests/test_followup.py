"""Follow-up jobs on small rows worked out by hand."""

import datetime as dt

import pytest
from pricewatch.operators import quotes as Q

D = dt.date.fromisoformat
FOOD = "product_code long, is_food boolean"


def test_bundle_priced_quotes(spark):
    at = dt.datetime(2024, 3, 8)
    rows = [(10, 1, 5.0), (10, 2, 7.0), (15, 1, 50.0), (16, 1, 4.0), (16, 2, 6.0), (25, 1, 3.0), (26, 1, None),
            (35, 1, 10.0), (35, 2, 99.0)]
    scanned = spark.createDataFrame([(D("2024-03-10"), p, s, "u", at, "shop", price) for p, s, price in rows],
                                    "report_date date, product_code long, store_id long, product_url string, "
                                    "captured_at timestamp_ntz, store_name string, price double")
    bundles = spark.createDataFrame([(10,)], "product_code long")
    pairs = spark.createDataFrame([(15, 16), (25, 26)], "parent_code long, accessory_code long")
    got = sorted((r.product_code, r.quoted_price, r.price, r.adjustment, r.stage)
                 for r in Q.bundle_priced_quotes(scanned, bundles, pairs).collect())
    assert got == [(10, 5.0, 12.0, "bundle", "kept"), (10, 7.0, 12.0, "bundle", "kept"),
                   (15, 50.0, 55.0, "accessory", "kept"), (16, 4.0, 4.0, "none", "kept"), (16, 6.0, 6.0, "none", "kept"),
                   (25, 3.0, 3.0, "none", "kept"), (35, 10.0, 10.0, "none", "outliers"), (35, 99.0, 99.0, "none", "outliers")]
