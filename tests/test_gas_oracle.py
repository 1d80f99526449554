"""Bottled-gas jobs against their reference SQL on the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from oracle import compare_with_sql
from pricewatch.operators import forecast
from pricewatch.plans import gas, gas_sql

CASES = [
    ("flatten_gas_feed", gas_sql.FLATTEN_GAS_FEED_SQL),
    ("normalize_gas_quotes", gas_sql.NORMALIZE_GAS_QUOTES_SQL),
    ("gas_weekly_benchmark", gas_sql.GAS_WEEKLY_BENCHMARK_SQL),
    ("gas_line_attributes", gas_sql.GAS_LINE_ATTRIBUTES_SQL),
    ("gas_monthly_savings", gas_sql.GAS_MONTHLY_SAVINGS_SQL),
    ("gas_line_savings", gas_sql.GAS_LINE_SAVINGS_SQL),
    ("gas_savings_by_size", gas_sql.GAS_SAVINGS_BY_SIZE_SQL),
    ("gas_price_box_stats", gas_sql.GAS_PRICE_BOX_STATS_SQL),
    ("new_gas_rows", gas_sql.NEW_GAS_ROWS_SQL),
    ("gas_price_history_load", gas_sql.GAS_PRICE_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, duck, name, sql):
    compare_with_sql(getattr(gas, name)(spark, base), duck, sql, label=name)


def test_history_load_is_idempotent(spark, base, tmp_path):
    target = str(tmp_path / "gas")
    feed = gas.feed(spark, base)
    first = gas.load_gas_history(feed, target + "/history", target + "/archive")
    again = gas.load_gas_history(feed, target + "/history", target + "/archive")
    assert first > 0 and again == 0
    assert spark.read.parquet(target + "/history").count() == first


def test_evolved_history_reads_null_for_old_rows(spark, base):
    df = gas.gas_price_history_evolve(spark, base)
    assert "loaded_on" in df.columns
    latest = df.agg({"valid_date": "max"}).collect()[0][0]
    old = df.filter(df.valid_date < latest)
    assert old.count() > 0 and old.filter(old.loaded_on.isNotNull()).count() == 0
    assert df.count() == gas.gas_price_history_load(spark, base).count()


def _series(values, start="2023-01-02"):
    weeks = pd.date_range(start, periods=len(values), freq="7D")
    return pd.DataFrame({"brand": "B", "model": "15 KG", "region": "R", "week": weeks.date,
                         "price": values, "through": weeks[-1].date() + pd.Timedelta(days=56)})


@pytest.mark.parametrize("kind", ["constant", "linear", "ar1"])
def test_forecast_beats_or_matches_last_value_on_held_out_weeks(kind):
    rng = np.random.default_rng(7)
    n = 80
    if kind == "constant":
        values = np.full(n, 20000.0)
    elif kind == "linear":
        values = 20000.0 + 35.0 * np.arange(n)
    else:
        d = np.zeros(n)
        for t in range(1, n):
            d[t] = 0.6 * d[t - 1] + rng.normal(0, 40)
        values = 20000.0 + np.cumsum(d)
    train, test = values[:-8], values[-8:]
    out = forecast.forecast_series(_series(train))
    projected = out[out["source"] == "forecast"]["price"].to_numpy()[:8]
    mape = np.mean(np.abs(projected - test) / test)
    naive = np.mean(np.abs(train[-1] - test) / test)
    assert mape <= naive * 1.10 + 1e-12
    assert (out["price"] > 0).all()


def test_forecast_fills_inner_gaps_and_never_repeats_a_week():
    df = _series([100.0, 110.0, 120.0, 130.0, 140.0, 150.0, 160.0, 170.0, 180.0, 190.0])
    df = df.drop(index=[3, 4]).reset_index(drop=True)
    out = forecast.forecast_series(df)
    assert out["week"].is_unique
    inner = out[(out["week"] == df["week"].iloc[2] + pd.Timedelta(days=7))]
    assert inner["source"].iloc[0] == "forecast"
    assert inner["price"].iloc[0] == pytest.approx(130.0)
    assert out["week"].max() == df["through"].iloc[0]


def test_short_series_repeat_their_last_price():
    out = forecast.forecast_series(_series([100.0, 120.0, 90.0]))
    assert (out[out["source"] == "forecast"]["price"] == 90.0).all()


def test_series_get_their_own_order_back():
    rng = np.random.default_rng(11)
    level, trend = [0.0, 0.0], 20000.0 + 60.0 * np.arange(400) + rng.normal(0, 5, 400).cumsum()
    for _ in range(1500):
        level.append(0.5 * level[-1] + 0.3 * level[-2] + rng.normal())
    ar2 = forecast.Arima(100 + np.array(level[100:]))
    assert (ar2.d, ar2.p) == (0, 2) and ar2.coefficients[1:] == pytest.approx([0.5, 0.3], abs=0.08)
    walk = forecast.Arima(trend)
    assert walk.d == 1 and walk.forecast(10)[-1] - trend[-1] == pytest.approx(600, abs=60)
    line = forecast.Arima(5.0 + 2.0 * np.arange(40))
    assert (line.d, line.p, line.aicc) == (1, 0, None) and line.forecast(3) == pytest.approx([85, 87, 89])
    flat = forecast.Arima(np.full(30, 7.0))
    assert (flat.d, flat.p, flat.aicc, flat.forecast(1)[0]) == (0, 0, None, 7.0)


def test_price_models_of_short_and_gappy_series(spark):
    weeks = pd.date_range("2024-01-01", periods=30, freq="7D")
    rows = [("A", "5 KG", "R", w.date(), 100.0 + 3 * k) for k, w in enumerate(weeks) if k not in (4, 5)]
    rows += [("B", "5 KG", None, w.date(), 100.0) for w in weeks[:10]] + [("C", "5 KG", "R", w.date(), 1.0) for w in weeks[::5]]
    df = spark.createDataFrame(rows, "brand string, model string, region string, week date, mean_price double")
    got = sorted(tuple(r) for r in forecast.gas_price_models(df).collect())
    assert got == [("A", "5 KG", "R", 30, 1, 0, None, pytest.approx(190.0)), ("B", "5 KG", None, 10, None, None, None, None),
                   ("C", "5 KG", "R", 26, None, None, None, None)]


def test_forecast_query_covers_each_series_through_the_horizon(spark, base):
    out = gas.gas_benchmark_forecast(spark, base)
    weekly = gas.gas_weekly_benchmark(spark, base)
    observed = out.filter(out.source == "observed")
    assert observed.count() == weekly.count()
    assert out.groupBy("brand", "model", "region", "week").count().filter("count > 1").count() == 0
    assert out.filter(out.price <= 0).count() == 0
