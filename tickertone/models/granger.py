"""Granger causality test of whether lagged sentiment predicts returns beyond lagged returns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertone.functions.sentiment import sentiment_index
from tickertone.operators.bars import BAR_KEY, bar_date_window, intraday_return
from tickertone.operators.panel import join_bars_with_daily, has_side
from tickertone.session import add_library_to_worker_path

NUM_LAGS = 3
MIN_OBSERVATIONS = 30

# A residual sum of squares below this counts as a perfect fit, whose F-statistic would be noise.
_PERFECT_FIT_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "observations": pa.int64(),
        **dict.fromkeys(
            ("rss_prices", "rss_both", "f_statistic", "p_value"), pa.float64()
        ),
    }
)


def run_granger_tests(bars: DataFrame, counts: DataFrame) -> DataFrame:
    """Run an F-test per ticker, comparing return regressions without and with lagged sentiment.

    An observation is a bar whose three preceding bars all have a return and a sentiment value. Each
    ticker is fitted in one task, with its row count bounded by the calendar, using a least-squares
    solver that tolerates collinearity.
    """
    lag_columns = {
        f"{name}_{lag}": F.lag(name, lag).over(bar_date_window())
        for name in ("change", "sentiment")
        for lag in range(1, NUM_LAGS + 1)
    }
    observations = (
        join_bars_with_daily(bars, counts)
        .filter(has_side("bar_date"))
        .select(
            *BAR_KEY,
            intraday_return().alias("change"),
            sentiment_index().alias("sentiment"),
        )
        .withColumns(lag_columns)
        .select("ticker", "change", *lag_columns)
        .dropna()
    )
    add_library_to_worker_path(bars.sparkSession)
    return observations.groupBy("ticker").applyInArrow(
        _test_ticker, from_arrow_schema(_RESULT_SCHEMA)
    )


def f_upper_tail(statistic: float, residual_dof: int) -> float:
    """Return the upper-tail probability of ``statistic`` under F(3, ``residual_dof``).

    Evaluates the regularised incomplete beta function I(x; a, 3/2) by recurrence, starting from
    a = 1/2 or 1 and incrementing a by one.
    """
    x = residual_dof / (residual_dof + 3 * statistic)
    if residual_dof % 2:
        a = 0.5
        tail = 2 / math.pi * (math.asin(math.sqrt(x)) + math.sqrt(x * (1 - x)))
    else:
        a, tail = 1.0, 1 - (1 - x) ** 1.5
    step = (
        x**a
        * (1 - x) ** 1.5
        * math.gamma(a + 1.5)
        / (math.gamma(a + 1) * math.gamma(1.5))
    )
    while a < residual_dof / 2:
        tail = tail - step
        step = step * x * (a + 1.5) / (a + 1)
        a = a + 1
    return min(max(tail, 0.0), 1.0)


def _test_ticker(observations: pa.Table) -> pa.Table:
    result = {
        "ticker": observations["ticker"][0].as_py(),
        "observations": len(observations),
    }
    if len(observations) >= MIN_OBSERVATIONS:
        returns, *lags = (column.to_numpy() for column in observations.columns[1:])
        rss_prices, rss_both = (
            _residual_sum_of_squares(returns, lags[:count])
            for count in (NUM_LAGS, 2 * NUM_LAGS)
        )
        result |= {"rss_prices": rss_prices, "rss_both": rss_both}
        if rss_both >= _PERFECT_FIT_TOLERANCE:
            residual_dof = len(returns) - 2 * NUM_LAGS - 1
            statistic = (
                max(rss_prices - rss_both, 0.0) / NUM_LAGS / (rss_both / residual_dof)
            )
            result |= {
                "f_statistic": statistic,
                "p_value": f_upper_tail(statistic, residual_dof),
            }
    return pa.Table.from_pylist([result], _RESULT_SCHEMA)


def _residual_sum_of_squares(target: np.ndarray, regressors: list[np.ndarray]) -> float:
    design = np.column_stack([np.ones(len(target)), *regressors])
    coefficients, *_ = np.linalg.lstsq(design, target)
    return float(np.square(target - design @ coefficients).sum())
