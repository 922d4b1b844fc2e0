"""Models perform well on held-out data, are deterministic and have no data leakage."""

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import DAY, HOUR, NOON, make_df, make_message, make_messages_df
from tickertone.models import direction, quality, segments, topics, wording
from tickertone.operators import bars, panel, sentiment
from tickertone.plans import models
from tickertone.sources.tables import Tables


def test_auc_counts_concordant_pairs_and_weights_ties_by_half(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (None, 0.5)]
    scored_df = make_df(spark, rows, "outcome boolean, p double")
    metrics = quality.compute_metrics(scored_df, F.col("outcome"), F.col("p"))
    assert metrics == quality.ClassificationMetrics(
        outcomes=4, accuracy=0.75, area_under_roc=3.5 / 4
    )


def test_direction_forecast_beats_chance_and_is_deterministic(
    spark, sample_data, caplog
):
    caplog.set_level("INFO", logger="tickertone")
    forecast_df = models.growth_direction_forecast(spark, sample_data)
    assert (
        quality.compute_metrics(
            forecast_df, F.col("went_up"), F.col("p_up")
        ).area_under_roc
        > 0.6
    )
    assert "area_under_roc=0." in caplog.text
    rerun_df = models.growth_direction_forecast(spark, sample_data)
    assert set(forecast_df.collect()) == set(rerun_df.collect())


def test_direction_forecast_covers_every_bar_without_lookahead_bias(
    spark, awkward_data
):
    tables = Tables(spark, awkward_data)
    start_date = date(2017, 4, 1)
    cutoff_date = date(2017, 4, 20)
    prices_df = bars.get_latest_bars(tables.downloads)
    counts_df = sentiment.compute_daily_counts(tables.messages)
    forecast_df = direction.forecast(prices_df, counts_df, start_date)
    holdout_df = panel.price_history(prices_df, counts_df).filter(
        F.col("bar_date") >= start_date
    )
    assert_rows_equal(
        forecast_df.filter(F.col("p_up").between(0, 1)).drop("p_up"),
        holdout_df.select("ticker", "bar_date", F.col("growth_7d") > 0),
    )
    within_cutoff = F.col("bar_date") <= cutoff_date
    point_in_time_df = direction.forecast(
        prices_df.filter(within_cutoff),
        counts_df.filter(F.col("trading_day") <= cutoff_date),
        start_date,
    )
    assert_rows_equal(
        point_in_time_df.drop("went_up"),
        forecast_df.filter(within_cutoff).drop("went_up"),
    )


def test_text_classifier_separates_held_out_messages(spark, sample_data):
    scored_df = models.untagged_sentiment_model(spark, sample_data)
    metrics = quality.compute_metrics(
        scored_df, F.col("stance") == "bullish", F.col("p_bullish")
    )
    assert metrics.area_under_roc > 0.8


def test_text_classifier_scores_unseen_rows_using_only_full_body_text(spark):
    holdout_time = NOON + 9 * DAY
    messages = [
        make_message("a", 1, "bullish", body="not weak"),
        make_message("a", 2, "Bearish", body="not strong"),
        make_message("a", 3, "neutral", body="not weak"),
        make_message("a", 4, None, body="filler " * 5000 + "not weak"),
        make_message("a", 5, None, body=None),
        make_message("a", 6, "bearish", "unreadable", body="not weak"),
        *(
            make_message("b", message_id, "bearish", holdout_time, body="not weak")
            for message_id in range(7, 20)
        ),
    ]
    scored_df = wording.score_unseen(
        make_messages_df(spark, messages), train_before=holdout_time.date()
    )
    p_bullish = dict(scored_df.select("id", "p_bullish").collect())
    assert sorted(p_bullish) == list(range(4, 20))
    assert p_bullish[4] > 0.9
    assert p_bullish[5] == pytest.approx(0.5)
    assert p_bullish[6] == p_bullish[7] > 0.9


def test_imputes_sentiment_of_untagged_messages_from_text(spark):
    messages = [
        make_message("a", 1, "bullish", body="to the moon"),
        make_message("a", 2, "bearish", body="going under fast"),
        make_message("a", 3, "neutral", body="to the moon"),
        make_message("a", 4, None, body="To the MOON"),
        make_message("a", 5, None, "unreadable", body="to the moon"),
        make_message("b", 6, None, body=None),
    ]
    row_a, row_b = sorted(
        wording.impute_sentiment(make_messages_df(spark, messages)).collect()
    )
    assert row_a[2:] == pytest.approx((2, 1, 2, 1, math.log(3 / 2)), abs=1e-4)
    assert row_b[2:] == pytest.approx((0, 1, 0.5, 0.5, 0))


def test_clustering_converges_and_is_deterministic(spark, sample_data):
    profiles_df = segments.build_hourly_profiles(
        Tables(spark, sample_data).messages, messages_above=100
    )
    points = np.array([row["profile"] for row in sorted(profiles_df.collect())])
    result_df = models.ticker_activity_segments(spark, sample_data)
    _, _, labels, reported_distances = map(np.array, zip(*sorted(result_df.collect())))

    assert points.sum(axis=1) == pytest.approx(1)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert reported_distances == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-8
    )
    assert (reported_distances - distances.min(axis=1)).max() < 0.0005
    assert_rows_equal(
        segments.cluster_profiles(profiles_df.repartition(5), 4), result_df
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    hours_by_ticker = {"a": [0], "b": [0, 0], "c": [0, 5, 5]}
    messages = [
        make_message(ticker, message_id, time=NOON + hour * HOUR)
        for ticker in hours_by_ticker
        for message_id, hour in enumerate(hours_by_ticker[ticker])
    ]
    profiles_df = segments.build_hourly_profiles(
        make_messages_df(spark, messages), messages_above=0
    )
    assert_rows_equal(
        segments.cluster_profiles(profiles_df, 4),
        [("a", 1, 1, 0.0), ("b", 2, 1, 0.0), ("c", 3, 0, 0.0)],
    )


def test_topic_model_recovers_two_synthetic_topics(spark):
    rng = random.Random(10)
    topic_specs = {
        "oil": (
            "bearish",
            ["barrel", "crude", "drilling", "pipeline", "refinery", "rig"],
        ),
        "bio": (
            "bullish",
            ["approval", "dose", "drug", "patients", "trial", "vaccine"],
        ),
    }
    messages = [
        make_message(
            ticker, message_id, tag, body="the " + " ".join(rng.sample(vocabulary, 4))
        )
        for ticker, (tag, vocabulary) in topic_specs.items()
        for message_id in range(400)
    ]
    messages += [
        make_message("oil", -1, body=None),
        make_message("mute", 1, body="the $MUTE"),
    ]
    topic_mix_df = topics.compute_topic_mix(make_messages_df(spark, messages), topics=2)

    assert_rows_equal(
        topic_mix_df.withColumn(
            "top_words", F.sort_array(F.split("top_words", " "))
        ).drop("topic"),
        [
            ("bio", topic_specs["bio"][1], 400, 1.0, 400, 0, math.log(401)),
            ("oil", topic_specs["oil"][1], 400, 400 / 401, 0, 400, -math.log(401)),
            ("oil", None, 1, 1 / 401, 1, 0, math.log(2)),
            ("mute", None, 1, 1.0, 1, 0, math.log(2)),
        ],
    )


def test_topic_model_is_deterministic(spark, sample_data):
    messages_df = Tables(spark, sample_data).messages
    assert_rows_equal(
        topics.compute_topic_mix(messages_df, 8),
        topics.compute_topic_mix(messages_df.repartition(3), 8),
    )


def test_messages_with_only_rare_words_are_assigned_a_topic(spark):
    vocabulary = [
        "q" + "".join(letters) for letters in product("abcdefghijklm", repeat=3)
    ]
    messages = [
        make_message("busy", message_id, body=" ".join(vocabulary))
        for message_id in range(3)
    ]
    messages.append(make_message("niche", 1, body="zirconium mine"))
    topic_mix_df = topics.compute_topic_mix(make_messages_df(spark, messages), topics=2)
    assert_rows_equal(
        topic_mix_df.filter("ticker = 'niche'").select("top_words", "messages"),
        [("mine zirconium", 1)],
    )


def test_clustering_raises_on_non_convergence(spark, sample_data, monkeypatch):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    profiles_df = segments.build_hourly_profiles(
        Tables(spark, sample_data).messages, messages_above=0
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.cluster_profiles(profiles_df, 2)
