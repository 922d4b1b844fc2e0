"""Graph queries over tickers linked by shared messages and shared authors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import authors, graph, sentiment, studies
from tickertone.operators.centrality import compute_centrality
from tickertone.operators.overlap import (
    OverlapThreshold,
    find_connecting_pairs,
    find_overlapping_pairs,
)
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import Tables

# Peer and group thresholds apply to shared messages; the audience threshold to shared authors.
PEER_THRESHOLD = OverlapThreshold(shared=3)
GROUP_THRESHOLD = OverlapThreshold(shared=3, jaccard=Fraction(1, 200))
AUDIENCE_OVERLAP_THRESHOLD = OverlapThreshold(jaccard=Fraction(3, 10), size=20)


def co_mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs that are co-mentioned in at least three messages."""
    peers = find_overlapping_pairs(
        Tables(spark, data_dir).messages, "id", PEER_THRESHOLD
    )
    return peers.select("ticker_a", "ticker_b", "shared", "jaccard")


def peer_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily sentiment between co-mentioned tickers."""
    messages = Tables(spark, data_dir).messages
    peers = find_overlapping_pairs(messages, "id", PEER_THRESHOLD)
    return studies.compute_peer_correlation(
        peers, sentiment.compute_daily_counts(messages), min_days=10
    )


def ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently co-mentioned tickers as watchlist candidates."""
    messages = Tables(spark, data_dir).messages
    edges = find_connecting_pairs(messages, "id", GROUP_THRESHOLD)
    return graph.find_connected_components(messages.select("ticker").distinct(), edges)


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph."""
    return compute_centrality(Tables(spark, data_dir).messages)


def active_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k = 10) of the bipartite author-ticker graph."""
    return graph.compute_k_core(
        authors.get_ticker_author_pairs(Tables(spark, data_dir).messages), min_links=10
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ticker pairs with high author overlap, with their exact Jaccard similarity."""
    ticker_authors = materialize(
        authors.get_ticker_author_pairs(Tables(spark, data_dir).messages)
    )
    pairs = find_overlapping_pairs(ticker_authors, "author", AUDIENCE_OVERLAP_THRESHOLD)
    return pairs.select("ticker_a", "ticker_b", F.col("jaccard").alias("overlap"))
