"""Apply backfill rules to the API calls recorded during ingestion.

A run paginates backwards through one ticker's feed, and each landed response represents one call.
The run ends at its first empty page or when its call budget is exhausted. Later calls are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.feed import order_by_call


def apply_call_budget(calls: DataFrame, budget: int) -> DataFrame:
    """Number each run's calls and set ``unused`` to the exclusion reason, or null for used calls.

    ``calls`` must have one row per response. It is scanned twice, so it should be cheap to read.
    """
    numbered = order_by_call("ticker", "run_id").with_running(
        calls,
        totals={"call_no": F.lit(1)},
        carried={"ended": F.when(F.col("status") == "empty", True)},
    )
    unused_reason = F.when(F.col("ended"), "after_end").when(
        F.col("call_no") > budget, "over_budget"
    )
    return numbered.withColumn("unused", unused_reason).drop("ended")


def build_call_log(
    calls: DataFrame, seen_messages: DataFrame, resume_cursors: DataFrame, budget: int
) -> DataFrame:
    """Return the ``stored`` message count, ``outcome`` and next cursor for each budgeted call.

    A call that returns a known message (``duplicate``) skips to its ``resume_id`` in
    ``resume_cursors``, one that does not (``continued``) advances below its last message, and a
    ``bad`` call leaves the cursor unchanged. ``ends_run`` marks the call that terminates a run
    with the reason: ``empty_page`` or ``budget``.
    """
    reply_stats = seen_messages.groupBy("reply_id").agg(
        F.count_if(~F.col("is_duplicate")).alias("stored"),
        F.bool_or("is_duplicate").alias("met_known"),
    )
    status = F.col("status")
    outcome = F.col("outcome")
    outcome_if_used = (
        F.when(status != "ok", status)
        .when(F.col("met_known"), "duplicate")
        .otherwise("continued")
    )
    next_cursor = (
        F.when(outcome == "continued", F.col("next_max_id"))
        .when(outcome == "duplicate", F.col("resume_id"))
        .when(outcome == "bad", F.col("max_id"))
    )
    exhausts_budget = F.col("unused").isNull() & (F.col("call_no") == budget)
    stop_reason = F.when(outcome == "empty", "empty_page").when(
        exhausts_budget, "budget"
    )
    return (
        calls.join(resume_cursors.select("reply_id", "resume_id"), "reply_id", "left")
        .join(reply_stats, "reply_id", "left")
        .withColumn("outcome", F.coalesce("unused", outcome_if_used))
        .select(
            "ticker",
            "run_id",
            F.col("call_no").cast("int"),
            "reply_id",
            "max_id",
            F.zeroifnull("stored").alias("stored"),
            "outcome",
            next_cursor.alias("next_max_id"),
            stop_reason.alias("ends_run"),
        )
    )
