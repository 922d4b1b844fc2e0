"""Compute point-in-time resume points after each call of a gap backfill.

Messages are grouped into *runs*: consecutive messages stored by one call with no gap between them.
Each ticker's runs and calls are numbered chronologically as *steps*. Inserting a run splits the
pair formed by its two neighbours and creates a new pair with each, so every adjacent pair, and
therefore every gap, is valid over an interval of steps. A call's resume point is the latest gap
that is valid at its step.

Finding a run's neighbours and a call's gaps are both as-of joins on step intervals. They are
rewritten as equi-joins on *spans*, the nodes of a segment tree over the steps: any interval
decomposes into O(log n) spans, and any step belongs to O(log n) spans. This avoids processing a
ticker's entire history in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join, force_shuffle_join
from tickertone.operators.gaps import BLOCK_KEY, is_gap
from tickertone.operators.ordering import BlockedOrder, with_rank
from tickertone.operators.rows import explode_variants
from tickertone.sources.scratch import materialize

# Runs within the same span of 2**6 steps are compared directly.
_SHORT_LEVELS = 6


@dataclass(frozen=True)
class _SpanHierarchy:
    """Segment tree over the steps below ``2 ** levels``. Span n has children 2n and 2n + 1."""

    levels: int

    @property
    def end(self) -> int:
        return 2**self.levels

    def holding(self, step_col: str) -> Column:
        """Explode a step into one row per span that contains it."""
        span_exprs = (
            f"({step_col} + {self.end}) >> {level}" for level in range(self.levels)
        )
        return F.explode(F.array(*map(F.expr, span_exprs)))

    def tiling(self, start_col: str, stop_col: str) -> Column:
        """Explode the interval ``[start, stop)`` into the fewest spans that cover it exactly."""
        span_exprs = []
        for level in range(self.levels):
            low = f"((({start_col} + {self.end - 1}) >> {level}) + 1)"
            high = f"(({stop_col} + {self.end}) >> {level})"
            span_exprs += [
                f"if({low} < {high} AND {low} % 2 = 1, {low}, NULL)",
                f"if({low} < {high} AND {high} % 2 = 1, {high} - 1, NULL)",
            ]
        return F.explode(F.array_compact(F.array(*map(F.expr, span_exprs))))


def with_resume_points_as_of(
    timeline: DataFrame, calls: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Return the ``resume_id`` right after each call, keyed by ``ticker`` and ``reply_id``.

    ``timeline`` must include the ``reply_id`` that stored each message, or null for pre-existing
    messages. As elsewhere, a ticker with fewer than two messages has no resume point.
    """
    # Ranking reads its input twice, so materialize the runs to avoid sorting all messages twice.
    runs = materialize(_build_runs(timeline, gap_threshold))
    events = runs.unionByName(calls[["ticker", "reply_id"]], allowMissingColumns=True)
    sort_order = [F.asc_nulls_first("reply_id"), F.asc_nulls_last("run.id")]
    steps = materialize(
        with_rank(events, sort_order, ["ticker"]).withColumnRenamed("rank_no", "step")
    )
    spans = _SpanHierarchy((steps.agg(F.max("step")).first()[0] or 1).bit_length())

    older = F.col("older")
    newer = F.col("newer")
    step = F.col("step")
    is_resume_candidate = older.isNull() | is_gap(
        older["last_time"], newer["first_time"], gap_threshold
    )
    adjacent_pairs = explode_variants(
        _with_neighbours(steps.filter("run IS NOT NULL"), spans),
        ["ticker", "step"],
        [
            {"older": older, "newer": F.col("run")},
            {"older": F.col("run"), "newer": newer},
            {"older": older, "newer": newer},
        ],
    )
    # A pair appears once when it is created, and again if a later run splits it.
    valid_until = F.when(F.count("*") > 1, F.max(step)).otherwise(spans.end)
    span_resume_points = (
        adjacent_pairs.filter(newer.isNotNull())
        .groupBy("ticker", older, newer)
        .agg(F.min(step).alias("formed"), valid_until.alias("parted"))
        .withColumn("span", spans.tiling("formed", "parted"))
        .groupBy("ticker", "span")
        .agg(
            F.max(F.when(is_resume_candidate, newer["id"])).alias("resume_id"),
            F.bool_or(older.isNotNull() | (newer["messages"] > 1)).alias("has_several"),
        )
    )
    return (
        steps.filter("run IS NULL")
        .withColumn("span", spans.holding("step"))
        .join(prepare_for_skew_join(span_resume_points), ["ticker", "span"], "left")
        .groupBy("ticker", "reply_id")
        .agg(F.when(F.bool_or("has_several"), F.max("resume_id")).alias("resume_id"))
    )


def _build_runs(timeline: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Group messages into runs identified by their minimum id. Runs never cross id blocks."""
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("id")
    follows_gap = is_gap(
        F.lag("message_time").over(block_window), F.col("message_time"), gap_threshold
    )
    is_same_call = F.lag("reply_id").over(block_window).eqNullSafe(F.col("reply_id"))
    run = F.struct(
        F.min("id").alias("id"),
        F.min_by("message_time", "id").alias("first_time"),
        F.max_by("message_time", "id").alias("last_time"),
        F.count("*").alias("messages"),
    )
    return (
        timeline.repartition(*BLOCK_KEY)
        .withColumn(
            "run_no", F.count_if(follows_gap | ~is_same_call).over(block_window)
        )
        .groupBy(*BLOCK_KEY, "reply_id", "run_no")
        .agg(run.alias("run"))
        .drop("run_no")
    )


def _with_neighbours(runs: DataFrame, spans: _SpanHierarchy) -> DataFrame:
    """Add each run's ``older`` and ``newer`` neighbours as of the step when it was inserted."""
    return (
        _nearest_in_short_span(runs)
        .unionByName(_nearest_in_first_halves(runs, spans))
        .groupBy("ticker", "step", "run")
        .agg(F.max("older").alias("older"), F.min("newer").alias("newer"))
    )


def _nearest_in_short_span(runs: DataFrame) -> DataFrame:
    """Find each run's nearest neighbours by id among earlier runs in the same short span."""
    span_window = Window.partitionBy(
        "ticker", F.shiftright("step", _SHORT_LEVELS)
    ).orderBy("step")
    run_id = F.col("run.id")
    return runs.withColumn("recent", F.collect_list("run").over(span_window)).select(
        "ticker",
        "step",
        "run",
        F.array_max(F.filter("recent", lambda other: other["id"] < run_id)).alias(
            "older"
        ),
        F.array_min(F.filter("recent", lambda other: other["id"] > run_id)).alias(
            "newer"
        ),
    )


def _nearest_in_first_halves(runs: DataFrame, spans: _SpanHierarchy) -> DataFrame:
    """For each run in the second half of a longer span, find its neighbours in the first half.

    Spans whose second half starts after a ticker's last step are filtered out, so one ticker's
    long history adds no work for the others.
    """
    is_descending = F.col("looks_up")

    def build_sort_key(col_name: str) -> Column:
        return F.when(is_descending, F.bitwise_not(col_name)).otherwise(F.col(col_name))

    last_steps = runs.groupBy("ticker").agg(F.max("step").alias("last_step"))
    levels = F.lit(list(range(_SHORT_LEVELS, spans.levels))).cast("array<int>")
    runs_by_span = (
        runs.join(prepare_for_skew_join(last_steps), "ticker")
        .withColumn("level", F.explode(levels))
        .filter("shiftleft(shiftright(step, level) | 1, level) <= last_step")
        .withColumn("span", F.expr(f"shiftright(step + {spans.end}, level + 1)"))
        .withColumn("offer", F.expr("if(getbit(step, level) = 0, run, NULL)"))
        .select("ticker", "block", "step", "run", "span", "offer")
        .withColumn("looks_up", F.explode(F.lit([False, True])))
    )
    return (
        BlockedOrder(
            ["ticker", "span", "looks_up"],
            build_sort_key("run.id"),
            build_sort_key("block"),
        )
        .with_running(
            force_shuffle_join(runs_by_span), carried={"nearest": F.col("offer")}
        )
        .filter("offer IS NULL")
        .select(
            "ticker",
            "step",
            "run",
            F.when(~is_descending, F.col("nearest")).alias("older"),
            F.when(is_descending, F.col("nearest")).alias("newer"),
        )
    )
