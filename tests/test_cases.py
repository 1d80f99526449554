"""Hand-worked cases on small rows built here, including odd rows (nulls, ties,
repeats). Expected values follow the savings rules, not a captured output."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricewatch.functions import columns as C
from pricewatch.operators import fuel as FU
from pricewatch.operators import gas as GA
from pricewatch.operators import goods as G
from pricewatch.operators import history as H
from pricewatch.operators import intervals as IV
from pricewatch.operators import orders as O
from pricewatch.operators import quotes as Q

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# ---------------------------------------------------------------- column helpers

def test_product_id_from_text(spark):
    df = spark.createDataFrame([("Paper (123) A4 (75 g)",), ("Paper",), ("Pen ( 42 )",),
                                ("Box (12a)",), (None,), ("Big (99999999999999999999)",)], "d string")
    got = [r[0] for r in df.select(C.product_id_from_text("d")).collect()]
    assert got == [123, None, 42, None, None, None]


def test_local_and_plain_numbers(spark):
    df = spark.createDataFrame([("1.234,5", "12.34"), ("$21.500", "12345.0"), ("", " "), (None, "x")],
                               "a string, b string")
    got = rows(df.select(C.local_number("a").alias("a"), C.plain_number("b").alias("b")), "a", "b")
    assert got == [(1234.5, 12.34), (21500.0, 12345.0), (None, None), (None, None)]


def test_dates_in_four_layouts_and_trailing_time(spark):
    df = spark.createDataFrame([("2024-05-10",), ("20240510",), ("5/3/2024",), ("05-03-2024",),
                                ("2024-05-10 00:00:00",), ("31/02/2024",), (None,)], "t string")
    got = [r[0] for r in df.select(C.parse_date_text("t")).collect()]
    assert got == [D(2024, 5, 10), D(2024, 5, 10), D(2024, 3, 5), D(2024, 3, 5), D(2024, 5, 10), None, None]


def test_tax_ids(spark):
    df = spark.createDataFrame([("97.195.033-2",), ("63451852",), ("1234-5",), (None,)], "t string")
    assert [r[0] for r in df.select(C.dotted_tax_id("t")).collect()] == ["97.195.033", "63.451.852", None, None]


def test_report_week_of_a_monday_run(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 8, 5, 9, 0)), (2, dt.datetime(2024, 8, 30, 9, 0)),
                                (3, None)], "order_id long, sent_at timestamp_ntz")
    got = rows(O.assign_report_week(df).orderBy("order_id"), "order_id", "report_date", "week_end")
    assert got == [(1, D(2024, 8, 4), D(2024, 8, 11)), (2, D(2024, 8, 25), D(2024, 8, 31))]


def test_report_text_formats(spark):
    df = spark.createDataFrame([(1234500000.0, 0.1234), (-4000.0, None)], "m double, r double")
    got = rows(df.select(C.money_millions_text("m").alias("m"), C.percent_text("r").alias("r")), "m", "r")
    assert got == [("$1.234,5", "12,3%"), ("$0,0", None)]


# ---------------------------------------------------------------- Pareto flags

@pytest.mark.parametrize("amounts,flags", [
    ([50, 30, 15, 5], [1, 1, 1, 0]),
    ([70, 10, 10, 10], [1, 0, 0, 0]),
    ([10] * 10, [0] * 10),
])
def test_pareto_flag_ties_share_one_running_total(spark, amounts, flags):
    data = [(D(2024, 1, 1), 1, i, float(a)) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(data, "period date, agreement_id long, product_id long, spend double")
    got = [r["is_top80"] for r in G.pareto_flag(df).orderBy("product_id").collect()]
    assert got == flags


def test_pareto_flags_of_a_group_spread_over_many_tasks(spark):
    amounts = [float(1 + k * 37 % 500) for k in range(4000)]
    data = [(D(2024, 1, 1), k % 50 == 0, k, a) for k, a in enumerate(amounts)]  # one group has nearly all products
    df = spark.createDataFrame(data, "period date, agreement_id boolean, product_id long, spend double").repartition(6)
    got = {r.product_id: r for r in G.pareto_flag(df).collect()}
    assert len(got) == 4000
    for group in (True, False):
        own = [(k, a) for _, g, k, a in data if g == group]
        total = sum(a for _, a in own)
        for k, a in own[::40]:
            cum = sum(b for _, b in own if b >= a)
            assert (got[k].cum_spend, got[k].total_spend) == (cum, total)
            assert got[k].is_top80 == int(cum / total <= 0.8 or cum - a <= 0.8 * total)


def test_pareto_flags_keep_products_whose_spend_differs_when_computed_again(spark):
    # Stands for sums of doubles, whose last digits depend on the order of the rows.
    spend = F.udf(lambda: float(int.from_bytes(os.urandom(6), "big")), "double").asNondeterministic()
    df = spark.range(50).select(F.lit(D(2024, 1, 1)).alias("period"), F.lit(1).alias("agreement_id"),
                                F.col("id").alias("product_id"), spend().alias("spend"))
    assert G.pareto_flag(df).count() == 50


def test_trailing_spend_covers_six_months_back_both_ends(spark):
    data = [(1, 1, 1, D(2024, 1, 1), 10.0), (2, 1, 1, D(2024, 7, 1), 1.0), (3, 1, 1, D(2023, 12, 31), 100.0),
            (4, 1, 1, D(2024, 7, 2), 1000.0), (5, None, 1, D(2024, 7, 1), 5.0)]
    lines = spark.createDataFrame(data, "item_id long, agreement_id long, product_id long, order_date date, amount_clp double")
    got = dict(rows(G.trailing_product_spend(lines), "period", "spend"))
    # 2024-07-01 looks back to 2024-01-01 inclusive; the 2023-12-31 line is out.
    assert got[D(2024, 7, 1)] == 11.0
    assert got[D(2024, 1, 1)] == 110.0
    assert D(2024, 8, 1) not in got


# ---------------------------------------------------------------- order lines

def order_tables(spark):
    day = dt.datetime(2024, 5, 10, 9)
    headers = spark.createDataFrame(
        [(1, "A", day, " clp", 7, 8, 703, 2, 4), (2, "B", day, "USD", 7, None, 703, 2, 4),
         (3, "C", day, None, None, 8, 703, 2, 4), (None, "D", day, "CLP", 7, 8, 703, 2, 4)],
        "order_id long, order_code string, sent_at timestamp_ntz, currency string, buyer_org long, seller_org long, "
        "justify_type int, is_integrated int, buyer_status int")
    items = spark.createDataFrame(
        [(10, 1, "T", 5801, "Pen (42)", 2.0, 100), (10, 1, "T", 5801, "Pen (42)", 2.0, 100), (11, 1, None, None, None, 0.0, 100),
         (12, 2, "T", 5801, "Pen", 1.0, 3), (13, 3, "T", 5801, "Pen (7)", 1.0, 3), (14, None, "T", 5801, "Pen (8)", 1.0, 3)],
        "item_id long, order_id long, tender_id string, agreement_id long, description string, quantity double, total_amount long")
    rates = spark.createDataFrame([("usd ", D(2024, 5, 1), D(2024, 5, 9), 900.0)],
                                  "currency string, date_from date, date_to date, value double")
    return headers, items, rates


def test_order_lines_of_odd_orders_and_repeated_items(spark):
    headers, items, rates = order_tables(spark)
    lines = O.eligible_order_lines(headers, items, None, rates, carry=["description"])
    got = rows(lines, "item_id", "product_id", "amount_clp", "unit_net", "description")
    assert sorted(got, key=lambda r: r[0]) == [
        (10, 42, 100.0, 50.0, "Pen (42)"), (10, 42, 100.0, 50.0, "Pen (42)"), (11, None, 100.0, None, None),
        (12, None, 2700.0, 2700.0, "Pen"), (13, 7, None, None, "Pen (7)")]


def test_order_lines_are_moved_once_and_without_their_description(spark):
    headers, items, rates = order_tables(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plans = O.eligible_order_lines(headers, items, None, rates)._jdf.queryExecution()
        above, joined, _ = plans.optimizedPlan().toString().partition("Join Inner")
        assert joined and "description" not in above
        assert "BroadcastHashJoin [currency" in plans.executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


# ---------------------------------------------------------------- quote cleaning

QUOTE_SCHEMA = ("product_code long, store_id long, category string, captured_at timestamp_ntz, "
                "store_name string, product_url string, product_name string, price double, "
                "agreement_price double, ranking string, alt_product string, source_file string")


def quote(code, store, day, price, name="Shop", url="u", file="weekly_prices_07-01-2024.xlsx", cat="Food"):
    return (code, store, cat, dt.datetime(2024, 1, day, 10), name, url, "P", price, None, "1", "no", file)


def test_capture_choice_first_last_and_dedup_before_validity(spark):
    df = Q.scan_quote_files(spark.createDataFrame(
        [quote(1, 1, 1, 100.0), quote(1, 1, 3, 120.0), quote(2, 1, 1, 0.0), quote(2, 1, 2, 120.0)], QUOTE_SCHEMA))
    first = dict(rows(Q.keep_one_capture(df, "first"), "product_code", "price"))
    last = dict(rows(Q.keep_one_capture(df, "last"), "product_code", "price"))
    assert first == {1: 100.0, 2: 0.0} and last == {1: 120.0, 2: 120.0}
    kept = rows(Q.clean_quotes_from_stages(Q.tag_cleaning_stages(df)), "product_code", "price")
    assert kept == [(1, 100.0)]


def test_outlier_rule_and_exact_limits(spark):
    data = [quote(1, s, 1, p, url=f"u{s}") for s, p in [(1, 100.0), (2, 100.0), (3, 400.0)]]
    data += [quote(2, s, 1, p, url=f"u{s}") for s, p in [(1, 30.0), (2, 170.0)]]
    tagged = Q.tag_cleaning_stages(Q.scan_quote_files(spark.createDataFrame(data, QUOTE_SCHEMA)))
    stage = {(r["product_code"], r["price"]): (r["stage"], r["deviation"]) for r in tagged.collect()}
    assert {k: v[0] for k, v in stage.items() if k[0] == 1} == {(1, 100.0): "outliers", (1, 400.0): "outliers"}
    assert stage[(2, 30.0)] == ("kept", pytest.approx(-70.0))
    assert stage[(2, 170.0)] == ("kept", pytest.approx(70.0))


def test_funnel_counts_add_up_and_lock_files_are_skipped(spark):
    data = [quote(1, 1, 1, 100.0)] * 3 + [quote(1, 1, 2, 90.0), quote(1, 2, 1, None, url="v"),
                                          quote(1, 3, 1, 50.0, name=None, url="w"),
                                          quote(9, 9, 1, 1.0, file="~$weekly_prices_07-01-2024.xlsx")]
    scanned = Q.scan_quote_files(spark.createDataFrame(data, QUOTE_SCHEMA))
    funnel = dict(rows(Q.cleaning_funnel(Q.tag_cleaning_stages(scanned)), "stage", "rows"))
    assert funnel == {"duplicates": 2, "repeat_captures": 1, "invalid": 2, "outliers": 0, "kept": 1}
    assert sum(funnel.values()) == scanned.count() == 6


def test_bundle_and_accessory_prices(spark):
    q = spark.createDataFrame([(D(2024, 1, 7), 1, 300.0), (D(2024, 1, 7), 1, 50.0), (D(2024, 1, 7), 2, 10.0),
                               (D(2024, 1, 7), 7, 4.0), (D(2024, 1, 7), 7, 6.0)],
                              "report_date date, product_code long, price double")
    bundled = sorted(r["price"] for r in Q.sum_bundle_prices(q, [1]).filter("product_code = 1").collect())
    assert bundled == [350.0, 350.0]
    pairs = spark.createDataFrame([(2, 7), (3, 8)], "parent_code long, accessory_code long")
    assert [r["price"] for r in Q.add_accessory_prices(q, pairs).filter("product_code = 2").collect()] == [15.0]


def test_category_labels(spark):
    df = spark.createDataFrame([("Others",), ("Other",), ("Hárdware ",), ("hardware",),
                                ("Office supplies",), (None,)], "category string")
    got = dict(rows(Q.recode_categories(df), "category", "label"))
    assert got == {"Others": "other", "Other": "other", "Hárdware ": "hardware", "hardware": "hardware",
                   "Office supplies": "office supplies", None: None}


# ---------------------------------------------------------------- orders and goods savings

def test_asof_rate_uses_rates_ended_by_the_order_date(spark):
    keys = spark.createDataFrame([("USD", D(2024, 7, 30)), ("USD", D(2024, 7, 27)), ("EUR", D(2024, 7, 30))],
                                 "currency string, order_date date")
    rates = spark.createDataFrame([("USD", D(2024, 7, 28), D(2024, 7, 29), 900.0),
                                   ("USD", D(2024, 7, 30), D(2024, 7, 31), 950.0),
                                   ("usd ", D(2024, 7, 28), D(2024, 7, 29), 900.0)],
                                  "currency string, date_from date, date_to date, value double")
    got = {(r["currency"], r["order_date"]): r["rate"] for r in O.resolve_rates_asof(keys, rates).collect()}
    assert got == {("USD", D(2024, 7, 30)): 900.0, ("USD", D(2024, 7, 27)): None, ("EUR", D(2024, 7, 30)): None}


def test_goods_line_savings_with_and_without_vat(spark):
    df = spark.createDataFrame([(1, 100.0, 10.0, 140.0, False), (2, 100.0, 10.0, 125.0, True),
                                (3, 100.0, 10.0, None, True)],
                               "item_id long, unit_net double, quantity double, benchmark double, is_food boolean")
    got = {r["item_id"]: (r["unit_price"], r["saving_rate"], r["saving_amount"])
           for r in G.goods_line_savings(df).collect()}
    assert got[1] == (pytest.approx(119.0), pytest.approx(0.15), pytest.approx(210.0))
    assert got[2] == (100.0, 0.2, 250.0)
    assert got[3] == (None, None, None)


def test_weekly_summary_weights_and_coverage(spark):
    data = [(1, D(2024, 1, 1), 7, 1, 100.0, 0.1, 10.0, True), (2, D(2024, 1, 1), 7, 2, 300.0, 0.3, 90.0, True),
            (3, D(2024, 1, 1), 7, 3, 100.0, 0.6, 60.0, False), (4, D(2024, 1, 1), 7, 4, 500.0, None, None, False)]
    df = spark.createDataFrame(data, "item_id long, order_date date, agreement_id long, product_id long, "
                                     "amount_clp double, saving_rate double, saving_amount double, in_band boolean")
    r = G.weekly_savings_summary(df).collect()[0]
    assert (r["rate"], r["monitored"], r["transacted"], r["coverage"], r["products"]) == (0.25, 400.0, 1000.0, 0.4, 2)


def test_excluded_products_keep_unknown_ids(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 6)], "item_id long, product_id long")
    assert sorted(r[0] for r in O.exclude_products(df, [5]).collect()) == [2, 3]


# ---------------------------------------------------------------- fuel

def test_fuel_line_savings_rounds_half_even(spark):
    df = spark.createDataFrame([("93", 47900.0, 40.0, 1200.0)], "fuel string, amount double, litres double, list_price double")
    r = FU.fuel_line_savings(df).collect()[0]
    assert (r["paid"], r["discount"], r["saving_amount"], r["saving_rate"]) == (1197.5, 2.0, 80.0, 0.002)


HIST = "station_id string, fuel string, valid_from date, valid_time string, price double, seen_on date"


def test_panel_carries_prices_and_bands_after_the_carry(spark):
    h = spark.createDataFrame([("a", "93", D(2024, 1, 2), None, 1200.0, D(2024, 1, 2)),
                               ("a", "93", D(2024, 1, 4), None, 1250.0, D(2024, 1, 4)),
                               ("b", "93", D(2024, 1, 1), None, 1200.0, D(2024, 1, 1)),
                               ("b", "93", D(2024, 1, 2), None, 12.0, D(2024, 1, 2)),
                               ("c", "93", D(2024, 1, 5), "08:00:00", 1200.0, D(2024, 1, 5)),
                               ("c", "93", D(2024, 1, 5), "18:00:00", 1250.0, D(2024, 1, 5))], HIST)
    got = {(r["station_id"], r["day"].day): r["price"] for r in H.daily_price_panel(h).collect()}
    assert [got[("a", d)] for d in range(2, 6)] == [1200.0, 1200.0, 1250.0, 1250.0]
    assert ("a", 1) not in got
    assert [got[("b", d)] for d in range(1, 6)] == [1200.0, None, None, None, None]
    assert got[("c", 5)] == 1250.0
    keys = spark.createDataFrame([("c", "93", D(2024, 1, 5)), ("a", "93", D(2024, 1, 3)), ("a", "93", D(2024, 1, 9))],
                                 "station_id string, fuel string, day date")
    asof = {(r["station_id"], r["day"].day): r["price"] for r in H.price_asof(keys, h).collect()}
    assert asof == {("c", 5): 1250.0, ("a", 3): 1200.0, ("a", 9): None}


def test_statement_normalization_both_suppliers(spark):
    data = [("f", "A", "s1", "103", "12345.0", "10.00", "97.195.033-2", "5", "20240510"),
            ("f", "A", "s1", "180", "100", "1.0", "63451852", None, "2024-05-10"),
            ("g", "B", "s2", "PETROLEO DIESEL  ", "21.338", "15,31", "92670182", None, "16/8/2024"),
            ("g", "B", "s2", "KEROSENE ", "1.000", "1,0", "92670182", None, "16-08-2024")]
    df = spark.createDataFrame(data, "source_file string, supplier string, station_ref string, product string, "
                                     "amount_text string, volume_text string, tax_id string, "
                                     "discount_text string, txn_date_text string")
    got = rows(FU.normalize_fuel_statements(df), "fuel", "litres", "amount", "txn_date", "tax_id")
    assert got == [("93", 10.0, 12295.0, D(2024, 5, 10), "97.195.033"),
                   ("OTHER", 1.0, 100.0, D(2024, 5, 10), "63.451.852"),
                   ("99", 15.31, 21338.0, D(2024, 8, 16), "92.670.182")]


# ---------------------------------------------------------------- history maintenance

def test_history_merge_appends_new_and_later_changes_only(spark):
    history = spark.createDataFrame([("a", "93", D(2024, 7, 1), None, 10.0, D(2024, 7, 1))], HIST)
    batch = spark.createDataFrame([("a", "93", D(2024, 7, 1), None, 10.0, D(2024, 7, 3)),
                                   ("a", "93", D(2024, 6, 30), None, 9.0, D(2024, 7, 3)),
                                   ("a", "93", D(2024, 7, 2), None, 11.0, D(2024, 7, 3)),
                                   ("b", "93", D(2024, 6, 1), None, 5.0, D(2024, 7, 3))],
                                  HIST.replace("seen_on", "load_date"))
    staged = batch.select(*H.CHANGE_COLUMNS)
    assert rows(H.drop_already_loaded(staged, history).orderBy("station_id", "valid_from"), "station_id", "valid_from") == [
        ("a", D(2024, 6, 30)), ("a", D(2024, 7, 2)), ("b", D(2024, 6, 1))]
    assert rows(H.new_station_rows(staged, history), "station_id") == [("b",)]
    assert rows(H.rows_after_high_water(staged, history), "valid_from") == [(D(2024, 7, 2),)]
    appended = H.appendable_changes(batch, history)
    assert sorted(rows(appended, "station_id", "valid_from")) == [("a", D(2024, 7, 2)), ("b", D(2024, 6, 1))]
    replay = H.appendable_changes(batch, history.unionByName(appended))
    assert replay.count() == 0


def test_appended_changes_do_not_depend_on_batch_boundaries(spark):
    history = spark.createDataFrame([("a", "93", D(2024, 7, 1), "10:00:00", 10.0, D(2024, 7, 1))], HIST)
    schema = HIST.replace("seen_on", "load_date")
    day2 = [("a", "93", D(2024, 7, 2), None, 11.0, D(2024, 7, 2))]
    day3 = [("a", "93", D(2024, 7, 2), None, 11.0, D(2024, 7, 3)), ("a", "93", D(2024, 7, 3), "09:00:00", 12.0, D(2024, 7, 3)),
            ("a", "93", D(2024, 7, 1), "23:00:00", 13.0, D(2024, 7, 3))]
    together = H.appendable_changes(spark.createDataFrame(day2 + day3, schema), history)
    first = H.appendable_changes(spark.createDataFrame(day2, schema), history)
    second = H.appendable_changes(spark.createDataFrame(day3, schema), history.unionByName(first))
    key = ("valid_from", "valid_time", "price", "seen_on")
    assert sorted(rows(together, *key), key=str) == sorted(rows(first.unionByName(second), *key), key=str)
    assert sorted(rows(together, "price", "seen_on")) == [(11.0, D(2024, 7, 2)), (12.0, D(2024, 7, 3))]


def test_type2_intervals(spark):
    data = [(1, D(2024, 1, 1), "a", "93", 10.0), (2, D(2024, 1, 1), "b", "93", 20.0), (3, D(2024, 1, 1), "c", "93", 30.0),
            (4, D(2024, 1, 2), "a", "93", 10.0), (5, D(2024, 1, 2), "b", "93", 21.0), (6, D(2024, 1, 2), "d", "93", 5.0)]
    flat = spark.createDataFrame(data, "snapshot_id long, load_date date, station_id string, fuel string, price double")
    out = IV.extend_intervals(spark.createDataFrame([], IV.STORED_SCHEMA), flat)
    assert out.count() == 5
    assert rows(out.filter("station_id = 'a'"), "first_seen", "last_seen") == [(D(2024, 1, 1), D(2024, 1, 2))]


def test_feed_without_fuel_prices_is_dropped(spark):
    bodies = ['{"codigo":" AB1 ","precios":[]}', '{"codigo":"ab2","precios":{"GLP":{"precio":"900"}}}',
              '{"codigo":"ab3","precios":{"93":{"precio":"1200.5","fecha_actualizacion":"2024-01-02",'
              '"hora_actualizacion":"10:00:00"},"DI":{"precio":"n/a"}}}']
    snaps = spark.createDataFrame([(i, D(2024, 1, 3), b) for i, b in enumerate(bodies)],
                                  "snapshot_id long, load_date date, body string")
    assert [r["snapshot_id"] for r in H.drop_unpriced(snaps).collect()] == [2]
    flat = H.flatten_station_feed(snaps).collect()
    assert [(r["station_id"], r["fuel"], r["price"], r["valid_time"]) for r in flat] == [("ab3", "93", 1200.5, "10:00:00")]


def test_backfill_fills_only_missing_times_after_the_cutoff(spark):
    history = spark.createDataFrame([("a", "93", D(2024, 2, 1), None, 10.0, D(2024, 2, 1)),
                                     ("a", "93", D(2023, 2, 1), None, 10.0, D(2023, 2, 1)),
                                     ("a", "93", D(2024, 2, 1), None, 10.0, D(2024, 2, 1))], HIST)
    feed = spark.createDataFrame([("a", "93", D(2024, 2, 1), "11:00:00", 10.0), ("a", "93", D(2024, 2, 1), "09:00:00", 10.0),
                                  ("a", "93", D(2023, 2, 1), "08:00:00", 10.0)],
                                 "station_id string, fuel string, valid_from date, valid_time string, price double")
    got = sorted(rows(H.backfill_valid_time(history, feed), "valid_from", "valid_time"), key=str)
    assert got == [(D(2023, 2, 1), None), (D(2024, 2, 1), "09:00:00"), (D(2024, 2, 1), "09:00:00")]


# ---------------------------------------------------------------- gas and reports

def test_gas_line_savings_with_vat_and_discount(spark):
    df = spark.createDataFrame([(1, 10000.0, 3.0, 17000.0), (2, 10000.0, 3.0, None)],
                               "item_id long, unit_net double, quantity double, benchmark double")
    got = {r["item_id"]: (r["unit_price"], r["saving_rate"], r["saving_amount"]) for r in GA.gas_line_savings(df).collect()}
    assert got[1] == (pytest.approx(11900.0), pytest.approx(0.3), pytest.approx(15300.0))
    assert got[2][1:] == (None, None)
    r = GA.gas_line_savings(df, discount=1000.0).filter("item_id = 1").collect()[0]
    assert r["saving_amount"] == pytest.approx(12300.0)


def test_gas_regions_and_models_are_normalized(spark):
    flat = spark.createDataFrame([(1, 0, "gasandino ", "Licuado", 15, "kg ", 100, "c1", " Region CentrÃ¡l", D(2024, 1, 3)),
                                  (1, 1, "X", "Catalitico", 15, "KG", 100, "c1", "R", D(2024, 1, 3)),
                                  (1, 2, "X", "Licuado", 2, "KG", 100, "c1", "R", D(2024, 1, 3))],
                                 "feed_row_id long, offer_index int, brand string, gas_type string, size int, "
                                 "unit string, price int, commune_id string, region string, valid_date date")
    got = rows(GA.normalize_gas_quotes(flat), "brand", "model", "region", "week")
    assert got == [("GASANDINO", "15 KG", "Region Central", D(2024, 1, 1))]


def test_box_stats_quartiles_whiskers_and_outliers(spark):
    prices = [1, 2, 3, 4, 100]
    df = spark.createDataFrame([("R", "15 KG", p) for p in prices], "region string, model string, price int")
    r = GA.price_box_stats(df).collect()[0]
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"], r["n"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1, 5)


def test_harmonize_headers(spark, tmp_path):
    from pricewatch.sources import files
    # Made-up statement file: padded and upper-case headers, an alias, a repeated
    # header (the first one wins) and an unknown column.
    path = tmp_path / "statement.csv"
    path.write_text(" Station ;LITROS;amount;Amount ;notes\nS1;12,5;1000;999;x\nS2;3;;7;y\n")
    raw = files.scan_delimited(spark, str(path), sep=";")
    out = files.harmonize_headers(raw, ["station", "litres", "amount", "tax_id"], {"litros": "litres"})
    assert out.columns == ["station", "litres", "amount", "tax_id"]
    assert sorted(tuple(r) for r in out.collect()) == [("S1", "12,5", "1000", None), ("S2", "3", None, None)]


def test_write_by_period_replaces_only_its_periods(spark, tmp_path):
    from pricewatch.sources import files
    target = str(tmp_path / "by_month")
    first = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 2, 1), 3)],
                                  "month date, v int")
    files.write_by_period(first, target, ["month"])
    rerun = spark.createDataFrame([(D(2024, 2, 1), 30), (D(2024, 2, 1), 31)], "month date, v int")
    files.write_by_period(rerun, target, ["month"])
    got = sorted((r["month"], r["v"]) for r in spark.read.parquet(target).collect())
    assert got == [(D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 2, 1), 30), (D(2024, 2, 1), 31)]


def test_order_lines_without_names_keep_every_line(spark):
    from pricewatch.plans import goods
    from oracle import data_dir
    base = data_dir("sf0.01")
    named = goods.order_lines(spark, base)
    plain = goods.order_lines(spark, base, names=False)
    assert "buyer" in named.columns and "buyer" not in plain.columns
    cols = plain.columns
    assert named.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(named.select(*cols)).count() == 0
