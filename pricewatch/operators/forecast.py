"""Weekly benchmark forecasting, one series per task.

Spark groups the weekly prices by series (brand, size, region) and hands each
series to a small NumPy model through ``applyInPandas``. A series is a few hundred
weeks at most, bounded by the calendar, so one series always fits one task; the
number of series grows with the data and spreads over the cluster.

The model of a series is ARIMA(p, d, 0) with a constant. It is differenced until a KPSS
test finds no trend in its level, and the number of past values that explain the next one
is chosen by AICc. The last weeks are held out to check the choice: where repeating the
last price would have been closer, the last price is repeated.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import config

# The per-series functions travel to the Python workers by value, so executors need
# NumPy and pandas but not this package on their path.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

SERIES_KEY = ["brand", "model", "region"]
OUTPUT_SCHEMA = "brand string, model string, region string, week date, price double, source string"


def kpss_statistic(x: np.ndarray) -> float:
    """How far a series strays from a fixed level; 0 for a constant one."""
    n, error = len(x), x - x.mean()
    if np.ptp(x) <= 1e-9 * max(1.0, np.abs(x).max()):
        return 0.0
    lags = int(4 * (n / 100) ** 0.25)
    variance = error @ error / n
    for lag in range(1, lags + 1):
        variance += 2 * (1 - lag / (lags + 1)) * (error[lag:] @ error[:-lag]) / n
    return float(np.sum(np.cumsum(error) ** 2) / (n * n * variance))


class Arima:
    """An ARIMA(p, d, 0) model with a constant, whose order the series itself decides.

    ``d`` is the least number of differences whose KPSS statistic is within the 5% limit,
    two at most. For each ``p`` the next value is regressed on a constant and the ``p``
    values before it, always over the same weeks, and the least AICc wins. A series that
    is constant once differenced has p = 0 and no AICc.
    """

    def __init__(self, series: np.ndarray):
        self.tails, x = [], np.asarray(series, float)
        while kpss_statistic(x) > config.KPSS_LIMIT and len(self.tails) < 2:
            self.tails.append(x[-1])
            x = np.diff(x)
        self.d, self.p, self.aicc, self.recent = len(self.tails), 0, None, x
        self.coefficients = np.array([x.mean()])
        if np.ptp(x) <= 1e-9 * max(1.0, np.abs(series).max()):
            return
        most = config.ARIMA_MOST_LAGS
        after, n = x[most:], len(x) - most
        for p in range(most + 1):
            design = np.column_stack([np.ones(n), *[x[most - lag:len(x) - lag] for lag in range(1, p + 1)]])
            fitted, *_ = np.linalg.lstsq(design, after, rcond=None)
            k, rss = p + 2, float(np.sum((after - design @ fitted) ** 2))
            aicc = n * np.log(max(rss, 1e-300) / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
            if self.aicc is None or aicc < self.aicc:
                self.p, self.aicc, self.coefficients = p, float(aicc), fitted

    def forecast(self, steps: int) -> np.ndarray:
        values = list(self.recent)
        for _ in range(steps):
            values.append(self.coefficients[0] + sum(c * values[-lag] for lag, c in enumerate(self.coefficients[1:], 1)))
        future = np.array(values[len(self.recent):])
        for last in reversed(self.tails):
            future = last + np.cumsum(future)
        return future


def _last_price(history: np.ndarray, steps: int) -> np.ndarray:
    return np.repeat(history[-1], steps)


def _arima(history: np.ndarray, steps: int) -> np.ndarray:
    return Arima(history).forecast(steps)


def _error(actual: np.ndarray, predicted: np.ndarray) -> float:
    return float(np.mean(np.abs(predicted - actual) / np.abs(actual)))


def choose_model(values: np.ndarray, holdout: int):
    """ARIMA, unless the series is too short for it or the last price did better on the held-out weeks."""
    if len(values) < config.ARIMA_MIN_WEEKS + holdout:
        return _last_price
    train, test = values[:-holdout], values[-holdout:]
    return _arima if _error(test, _arima(train, holdout)) <= _error(test, _last_price(train, holdout)) else _last_price


def _weekly(pdf: pd.DataFrame) -> pd.Series:
    """A series' prices by week, with gaps for inner weeks without one."""
    weeks = pd.to_datetime(pdf["week"])
    observed = pd.Series(pdf["price"].astype(float).to_numpy(), index=weeks).sort_index()
    return observed.reindex(pd.date_range(weeks.min(), weeks.max(), freq="7D"))


def forecast_series(pdf: pd.DataFrame, holdout: int = config.FORECAST_HOLDOUT_WEEKS,
                    min_obs: int = config.FORECAST_MIN_OBSERVATIONS) -> pd.DataFrame:
    """Observed weeks, interpolated inner gaps and projected weeks of one series."""
    inner = _weekly(pdf)
    filled = inner.interpolate(method="linear")
    grid = pd.date_range(inner.index[0], max(inner.index[-1], pd.to_datetime(pdf["through"].iloc[0])), freq="7D")
    steps = len(grid) - len(filled)
    model = choose_model(filled.to_numpy(), holdout) if len(pdf) >= min_obs else _last_price
    future = model(filled.to_numpy(), steps)
    future = np.where(np.isfinite(future) & (future > 0), future, filled.iloc[-1])
    values = np.concatenate([filled.to_numpy(), future])
    source = np.where(np.concatenate([inner.notna().to_numpy(), np.zeros(steps, dtype=bool)]),
                      "observed", "forecast")
    key = pdf.iloc[0]
    return pd.DataFrame({"brand": key["brand"], "model": key["model"], "region": key["region"],
                         "week": grid.date, "price": values, "source": source})


def _forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    return forecast_series(pdf)


def gas_benchmark_forecast(weekly: DataFrame, through=None,
                           extra_weeks: int = config.FORECAST_EXTRA_WEEKS) -> DataFrame:
    """Observed weekly prices plus projections past each series' last observed week.

    ``through`` is the last week to project (a date, date text or date column);
    it defaults to the last week in the data plus ``extra_weeks`` weeks.
    No week appears twice in a series.
    """
    if through is None:
        horizon = F.date_add(weekly.select(F.max("week")).scalar(), 7 * extra_weeks)
    else:
        horizon = F.lit(through).cast("date")
    series = weekly.select(*SERIES_KEY, "week", F.col("mean_price").alias("price"),
                           horizon.alias("through"))
    return series.groupBy(*SERIES_KEY).applyInPandas(_forecast_group, OUTPUT_SCHEMA)


MODEL_SCHEMA = "brand string, model string, region string, weeks long, d int, p int, aicc double, next_price double"


def _series_model(pdf: pd.DataFrame) -> pd.DataFrame:
    values = _weekly(pdf).interpolate(method="linear").to_numpy()
    row = {**pdf.iloc[0][SERIES_KEY], "weeks": len(values), "d": None, "p": None, "aicc": None, "next_price": None}
    if len(pdf) >= config.FORECAST_MIN_OBSERVATIONS and len(values) >= config.ARIMA_MIN_WEEKS:
        chosen = Arima(values)
        row |= {"d": chosen.d, "p": chosen.p, "aicc": chosen.aicc, "next_price": chosen.forecast(1)[0]}
    return pd.DataFrame([row], dtype=object)


def gas_price_models(weekly: DataFrame) -> DataFrame:
    """The ARIMA model of each weekly price series, and its price for the week after the last.

    ``weeks`` counts the series' weeks, inner gaps included, which a straight line fills. A
    series with too few observed or too few weeks in all has no model.
    """
    series = weekly.select(*SERIES_KEY, "week", F.col("mean_price").alias("price"))
    return series.groupBy(*SERIES_KEY).applyInPandas(lambda pdf: _series_model(pdf), MODEL_SCHEMA)
