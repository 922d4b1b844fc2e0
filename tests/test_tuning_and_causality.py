"""Test span tuning and Granger causality on synthetic prices with a known dependence on sentiment."""

import math
import random

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    make_daily_bars,
    date_at_offset,
    make_daily_messages,
    write_data_folder,
)
from tickertone.jobs.predictions import tune_spans
from tickertone.models.granger import f_upper_tail
from tickertone.plans.studies import sentiment_granger_test
from tickertone.sources.tables import Tables

BULLISH_COUNTS = random.Random(1).choices(range(1, 6), k=60)
TAGS_BY_DAY = {day: "+" * count for day, count in enumerate(BULLISH_COUNTS)}


def test_tuning_recovers_known_span_and_horizon(spark, tmp_path, caplog):
    smoothed = [None] + [
        math.log(1 + sum(BULLISH_COUNTS[n - 1 : n + 1])) for n in range(1, 60)
    ]
    prices = [10] * 10 + [10 + sentiment for sentiment in smoothed[1:51]]
    data_dir = write_data_folder(
        tmp_path,
        ticker_messages=make_daily_messages("a", TAGS_BY_DAY)
        + make_daily_messages("b", TAGS_BY_DAY),
        price_bars=make_daily_bars("A", prices) + make_daily_bars("b", prices),
    )
    input_paths = map(Tables(spark, data_dir).path, ["ticker_messages", "price_bars"])
    best_params_df = tune_spans(
        spark,
        *input_paths,
        data_dir,
        ["A", "nope"],
        [5, 2],
        [1, 9],
        split=date_at_offset(45),
    )
    assert_rows_equal(best_params_df, [("a", 2, 9, 35, 1.0, 6, 1.0)])
    assert "Unknown tickers: nope" in caplog.text
    expected_returns = [
        0.0,
        *(sentiment / 10 for sentiment in smoothed[1:51]),
        *[None] * 9,
    ]
    series_df = spark.read.parquet(f"{data_dir}/tuned_series")
    assert_rows_equal(
        series_df,
        [("a", date_at_offset(n), expected_returns[n], smoothed[n]) for n in range(60)],
    )


@pytest.mark.parametrize(
    ("statistic", "freedom", "tail"),
    [
        (0, 23, 1),
        (3.028, 23, 0.05),
        (2.922, 30, 0.05),
        (4.126, 60, 0.01),
        (2.614, 1001, 0.05),
    ],
)
def test_f_upper_tail_matches_published_critical_values(statistic, freedom, tail):
    assert f_upper_tail(statistic, freedom) == pytest.approx(tail, rel=1e-3)


def test_granger_detects_leading_sentiment_and_handles_degenerate_fits(spark, tmp_path):
    noise = np.random.default_rng(2).normal(0, 0.05, 60)
    signal = np.r_[0, np.log1p(BULLISH_COUNTS[:-1])]
    price_changes = {
        "led": signal + noise,
        "exact": signal,
        "flat": 0 * signal,
        "random": noise,
        "short": signal[:32],
    }
    data_dir = write_data_folder(
        tmp_path,
        ticker_messages=[
            row
            for ticker in price_changes
            for row in make_daily_messages(ticker, TAGS_BY_DAY)
        ],
        price_bars=[
            row
            for ticker in price_changes
            for row in make_daily_bars(ticker, 10 + price_changes[ticker])
        ],
    )
    results = {
        row.ticker: row for row in sentiment_granger_test(spark, data_dir).collect()
    }
    assert results["short"][1:] == (29, None, None, None, None)
    assert results["flat"][1:] == (57, 0, 0, None, None)
    assert results["exact"].rss_prices > 0.01 and results["exact"].p_value is None
    assert results["led"].p_value < 1e-9
    assert results["random"].p_value == f_upper_tail(results["random"].f_statistic, 50)

    lagged_features = [
        series[3 - lag : -lag]
        for series in (noise / 10, np.log1p(BULLISH_COUNTS))
        for lag in (1, 2, 3)
    ]
    _, r_matrix = np.linalg.qr(
        np.column_stack([np.ones(57), *lagged_features, noise[3:] / 10])
    )
    rss_restricted = np.square(r_matrix[4:, -1]).sum()
    rss_full = r_matrix[-1, -1] ** 2
    assert results["random"][2:5] == pytest.approx(
        (rss_restricted, rss_full, (rss_restricted - rss_full) / 3 / (rss_full / 50))
    )
