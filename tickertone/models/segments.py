"""Segment tickers by their hourly message distribution using k-means.

Spark ML's k-means samples initial centroids per partition and may produce empty clusters. This
version uses farthest-first initialization, so segments are non-empty and partitioning-independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.activity import HOURS_PER_DAY, count_messages_by_hour
from tickertone.sources.scratch import materialize

Centroid = list[float]

# Maximum centroid shift at convergence. No profile is then closer to another centroid than to its
# own by more than twice this value.
_CONVERGENCE_TOLERANCE = 2e-4
MAX_ITERATIONS = 500

# Partial sums are merged in arbitrary order. Round the centroids so that floating-point noise does
# not affect segment assignments.
_CENTROID_DIGITS = 10


def build_hourly_profiles(messages: DataFrame, messages_above: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly message shares for each high-volume ticker."""
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.zeroifnull(F.try_element_at("hours", hour)["messages"])
        / F.col("messages"),
    )
    return (
        count_messages_by_hour(messages)
        .filter(F.col("messages") > messages_above)
        .select("ticker", "messages", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    """Run k-means and return each profile's segment and distance from the segment mean."""
    profiles = materialize(profiles)
    most_active = profiles.orderBy(F.desc("messages"), "ticker").first()
    if most_active is None:
        placeholder_centroids = [[0.0] * HOURS_PER_DAY]
        return _assign_segments(profiles, placeholder_centroids, placeholder_centroids)
    means = [most_active["profile"]]
    for _ in range(MAX_ITERATIONS):
        centroids = _add_farthest_centroids(profiles, means, segments)
        means = _compute_cluster_means(profiles, centroids)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            return _assign_segments(profiles, centroids, means)
    raise RuntimeError(f"The segments did not settle in {MAX_ITERATIONS} iterations.")


def _centroid_distances(centroids: list[Centroid]) -> Column:
    # Use a single JSON literal, parsed once, to avoid a JVM call per coordinate.
    centroid_array = F.from_json(F.lit(str(centroids)), "array<array<double>>")
    return F.transform(
        centroid_array,
        lambda centroid: F.sqrt(
            F.aggregate(
                F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, squared_diff: acc + squared_diff,
            )
        ),
    )


def _with_nearest_centroid(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", _centroid_distances(centroids)).withColumns(
        {
            "segment": (F.array_position("distances", min_distance) - 1).cast("int"),
            "distance": min_distance,
        }
    )


def _add_farthest_centroids(
    profiles: DataFrame, centroids: list[Centroid], segments: int
) -> list[Centroid]:
    """Add centroids farthest-first until there are ``segments`` or no distinct profile remains."""
    centroids = list(centroids)
    while len(centroids) < segments:
        farthest = (
            _with_nearest_centroid(profiles, centroids)
            .orderBy(F.desc("distance"), "ticker")
            .first()
        )
        if farthest["distance"] == 0:
            break
        centroids.append(farthest["profile"])
    return centroids


def _compute_cluster_means(
    profiles: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the mean profile of each non-empty cluster, in centroid order."""
    hourly_means = (
        _with_nearest_centroid(profiles, centroids)
        .select("segment", F.posexplode("profile").alias("hour", "share"))
        .groupBy("segment", "hour")
        .avg("share")
    )
    means: dict[int, Centroid] = {}
    for segment, _, share in sorted(hourly_means.collect()):
        means.setdefault(segment, []).append(round(share, _CENTROID_DIGITS))
    return list(means.values())


def _assign_segments(
    profiles: DataFrame, centroids: list[Centroid], means: list[Centroid]
) -> DataFrame:
    distance = _centroid_distances(means)[F.col("segment")].alias("distance")
    return _with_nearest_centroid(profiles, centroids).select(
        "ticker", "messages", "segment", distance
    )
