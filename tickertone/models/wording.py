"""A naive Bayes text classifier that scores untagged messages as bullish or bearish.

The model is a table of weights for hashed unigrams and bigrams. Training is a single distributed
aggregation by term, whereas Spark ML's naive Bayes merges all partial results for a class in one
task. Weights are stored as integers, so identical bodies always get the same score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import (
    BULLISH,
    STANCES,
    sentiment_index,
    stance_counts,
)
from tickertone.functions.text import words
from tickertone.operators.messages import parse_messages
from tickertone.sources.scratch import materialize

# Number of hash buckets, which bounds the size of the broadcast model.
NUM_HASHED_TERMS = 2**17

# Bias term added to every body, including empty ones. Its weight is the class prior.
_PRIOR_TERM = -1
_SMOOTHING = 0.1
_WEIGHT_SCALE = 1_000_000


def _explode_terms(messages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per message and distinct term. Bigrams capture negations like "not weak"."""
    next_words = F.slice("words", 2, F.size("words"))
    hashes = F.concat(
        F.transform("words", lambda word: F.pmod(F.xxhash64(word), NUM_HASHED_TERMS)),
        F.zip_with(
            "words", next_words, lambda a, b: F.pmod(F.xxhash64(a, b), NUM_HASHED_TERMS)
        ),
    )
    terms = F.array_append(F.array_distinct(hashes), _PRIOR_TERM)
    tokenized = messages.select(*columns, words(F.col("body")).alias("words"))
    return tokenized.select(*columns, F.explode(terms).alias("term"))


def fit(labelled: DataFrame) -> DataFrame:
    """Fit each term's ``weight`` (scaled bullish log odds) on messages with a ``stance``."""
    term_counts = materialize(
        _explode_terms(labelled, "stance").groupBy("term").agg(*stance_counts())
    )
    is_prior = F.col("term") == _PRIOR_TERM
    smoothed = [F.col(stance) + _SMOOTHING for stance in STANCES]
    totals = term_counts.filter(~is_prior).agg(
        *(F.sum(stance) + F.count("*") * _SMOOTHING for stance in STANCES)
    )
    bullish_likelihood, bearish_likelihood = (
        count / total for count, total in zip(smoothed, totals.first())
    )
    log_odds = F.when(is_prior, sentiment_index()).otherwise(
        F.ln(bullish_likelihood / bearish_likelihood)
    )
    return term_counts.select(
        "term", F.round(log_odds * _WEIGHT_SCALE).cast("long").alias("weight")
    )


def score_messages(
    messages: DataFrame, model: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each message's ticker, id, ``extra_columns`` and bullish probability ``p_bullish``."""
    columns = ("ticker", "id", *extra_columns)
    log_odds = F.zeroifnull(F.sum("weight")) / _WEIGHT_SCALE
    return (
        _explode_terms(messages, *columns)
        .join(F.broadcast(model), "term", "left")
        .groupBy(*columns)
        .agg((1 / (1 + F.exp(-log_odds))).alias("p_bullish"))
    )


def score_unseen(messages: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled messages before ``train_before``, then score held-out and untagged ones."""
    parsed = parse_messages(messages)
    is_labelled = F.col("stance").isNotNull()
    is_before_cutoff = (F.col("message_time").cast("date") < train_before).eqNullSafe(
        True
    )
    model = fit(parsed.filter(is_labelled & is_before_cutoff))
    return score_messages(
        parsed.filter(~F.col("tagged") | (is_labelled & ~is_before_cutoff)),
        model,
        "stance",
    )


def impute_sentiment(messages: DataFrame) -> DataFrame:
    """Compute daily sentiment, weighting untagged messages by their predicted class probabilities.

    The model is trained on all labelled messages, which introduces look-ahead bias. This is fine
    for historical analysis, but a backtest must call ``fit`` on earlier messages only.
    """
    parsed = parse_messages(messages)
    is_labelled = F.col("stance").isNotNull()
    model = fit(parsed.filter(is_labelled))
    dated = parsed.filter(F.col("trading_day").isNotNull())
    imputed = score_messages(
        dated.filter(~F.col("tagged")), model, "trading_day", "stance"
    )
    labelled = dated.filter(is_labelled).withColumn(
        "p_bullish", (F.col("stance") == BULLISH).cast("double")
    )
    return (
        imputed.union(labelled.select(*imputed.columns))
        .groupBy("ticker", "trading_day")
        .agg(
            F.count("stance").alias("tagged"),
            F.count_if(~is_labelled).alias("imputed"),
            F.sum("p_bullish").alias("bullish_weight"),
            F.sum(1 - F.col("p_bullish")).alias("bearish_weight"),
        )
        .withColumn("sentiment", sentiment_index("bullish_weight", "bearish_weight"))
    )
