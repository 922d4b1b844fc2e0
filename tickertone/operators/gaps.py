"""Pauses and holes in each ticker's stored history.

A ticker's *timeline* is its readable messages in id order. A *hole* is a pause between neighbours
of at least a given length, and holes cut the timeline into *stretches*. Timelines are processed in
id blocks (see ``ordering``), so no task ever sorts a whole ticker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.times import parse_created_at, seconds_between, whole_days
from tickertone.joins import broadcast_if_small
from tickertone.operators.messages import filter_valid_timestamps
from tickertone.operators.ordering import BlockedOrder, with_id_block
from tickertone.operators.rows import explode_variants, with_costly
from tickertone.sources.scratch import materialize

BLOCK_KEY = ["ticker", "block"]

# A quantile's rank is off by at most the number of pauses divided by this.
_QUANTILE_ACCURACY = 2000

# What timeline returns.
TIMELINE_SCHEMA = "ticker string, block bigint, id bigint, message_time timestamp_ntz"

# What block_summaries returns. hole_id, hole_time and hole_place describe the newest inner hole.
BLOCK_SUMMARY_SCHEMA = """
    ticker string, block bigint, block_messages bigint, first_id bigint, first_time timestamp_ntz,
    last_id bigint, last_time timestamp_ntz, inner_holes bigint, hole_id bigint,
    hole_time timestamp_ntz, hole_place bigint
"""


def timeline(
    messages: DataFrame, block: Column | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Ticker, id block, id, time and any ``extra`` columns of the readable messages.

    Unless ``block`` is given, a sample is drawn here, by which only the large tickers are cut.
    """
    readable = filter_valid_timestamps(messages).select(
        "ticker", "id", "message_time", *extra
    )
    if block is None:
        blocked = with_id_block(readable, messages, "ticker")
    else:
        blocked = readable.withColumn("block", block)
    return blocked.select(*BLOCK_KEY, "id", "message_time", *extra)


def fine_timeline(messages: DataFrame, *extra: str) -> DataFrame:
    """A timeline with ``extra`` columns, in which even a small ticker's blocks span little time."""
    readable = filter_valid_timestamps(messages).select(
        "ticker", "id", "message_time", *extra
    )
    return with_id_block(readable, messages).select(
        *BLOCK_KEY, "id", "message_time", *extra
    )


def pauses(line: DataFrame) -> DataFrame:
    """The seconds from each message's older neighbour to it."""
    return (
        BlockedOrder(["ticker"], F.col("id"), F.col("block"))
        .with_previous(line, "id", "message_time")
        .filter(F.col("previous_id").isNotNull())
        .select(
            "ticker",
            "id",
            F.col("previous_id").alias("older_id"),
            seconds_between(
                F.col("previous_message_time"), F.col("message_time")
            ).alias("gap_seconds"),
        )
    )


def label_pauses(line: DataFrame) -> DataFrame:
    """Pauses in whole days, labelled where they are clearly under or over one day."""
    days = F.col("gap_days")
    return (
        pauses(line)
        .withColumn("gap_days", whole_days(F.col("gap_seconds")))
        .withColumn(
            "gap_label", F.when(days == 0, "under_a_day").when(days > 1, "over_a_day")
        )
    )


def compute_pause_quantiles(
    line: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Each ticker's number of pauses, its longest one, and named quantiles from a sketch."""
    sketch = F.percentile_approx(
        "gap_seconds", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    sketched = (
        pauses(line)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("pauses"),
            sketch.alias("estimates"),
            F.max("gap_seconds").alias("longest"),
        )
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return sketched.select("ticker", "pauses", *estimates, "longest")


def is_gap(older_time: Column, time: Column, hole: timedelta) -> Column:
    """Whether the pause between two neighbours is at least ``hole``; false if one is missing."""
    return (seconds_between(older_time, time) >= hole.total_seconds()).eqNullSafe(True)


def _with_intra_block_gaps(line: DataFrame, hole: timedelta) -> DataFrame:
    """What can be said about each message from its own block alone."""
    in_block = Window.partitionBy(*BLOCK_KEY).orderBy("id")
    return (
        line.repartition(*BLOCK_KEY)
        .withColumns(
            {
                "place": F.row_number().over(in_block),
                "older_id": F.lag("id").over(in_block),
                "older_time": F.lag("message_time").over(in_block),
            }
        )
        .withColumn(
            "after_hole", is_gap(F.col("older_time"), F.col("message_time"), hole)
        )
        .withColumn("holes_so_far", F.count_if("after_hole").over(in_block))
    )


def _build_aggregates(**expressions: str) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def _block_bounds_aggregates() -> list[Column]:
    return _build_aggregates(
        block_messages="count(*)",
        first_id="min(id)",
        first_time="min_by(message_time, id)",
        last_id="max(id)",
        last_time="max_by(message_time, id)",
    )


def _latest_gap_aggregates() -> list[Column]:
    return _build_aggregates(
        hole_id="max(hole_id)", hole_time="max_by(message_time, hole_id)"
    )


def outline() -> list[Column]:
    """Aggregates that outline a block of the timeline, or any part of one, in a single pass."""
    extremes = [
        F.min("message_time").alias("earliest"),
        F.max("message_time").alias("latest"),
    ]
    return [*_block_bounds_aggregates(), *extremes]


def _merged_bounds_aggregates() -> list[Column]:
    return _build_aggregates(
        block_messages="sum(block_messages)",
        first_id="min(first_id)",
        first_time="min_by(first_time, first_id)",
        last_id="max(last_id)",
        last_time="max_by(last_time, last_id)",
    )


def summarise_blocks(line: DataFrame, hole: timedelta) -> DataFrame:
    """One row per ticker and id block, from which holes can be found without the messages."""
    return (
        _with_intra_block_gaps(line, hole)
        .withColumn("hole_id", F.when(F.col("after_hole"), F.col("id")))
        .groupBy(*BLOCK_KEY)
        .agg(
            *_block_bounds_aggregates(),
            F.count("hole_id").alias("inner_holes"),
            *_latest_gap_aggregates(),
            F.max_by("place", "hole_id").cast("long").alias("hole_place"),
        )
    )


def roll_up_summaries(summaries: DataFrame, hole: timedelta, bits: int) -> DataFrame:
    """The summaries of blocks that each join up ``2 ** bits`` of the given ones."""
    oldest_first = Window.partitionBy(*BLOCK_KEY).orderBy("first_id")
    seam_is_hole = is_gap(
        F.lag("last_time").over(oldest_first), F.col("first_time"), hole
    )
    older_messages = F.sum("block_messages").over(oldest_first) - F.col(
        "block_messages"
    )
    regrouped = summaries.withColumn("block", F.shiftright("block", bits)).repartition(
        *BLOCK_KEY
    )
    with_seams = regrouped.withColumns(
        {
            "inner_holes": F.col("inner_holes") + seam_is_hole.cast("int"),
            "hole_id": F.coalesce("hole_id", F.when(seam_is_hole, F.col("first_id"))),
            "hole_time": F.coalesce("hole_time", "first_time"),
            "hole_place": older_messages + F.coalesce("hole_place", F.lit(1)),
        }
    )
    return with_seams.groupBy(*BLOCK_KEY).agg(
        *_merged_bounds_aggregates(),
        F.sum("inner_holes").alias("inner_holes"),
        F.max("hole_id").alias("hole_id"),
        *(
            F.max_by(name, "hole_id").alias(name)
            for name in ("hole_time", "hole_place")
        ),
    )


def _summarise_blocks_for_long_gaps(
    line: DataFrame, hole: timedelta, parts: DataFrame
) -> DataFrame:
    """The same summaries without shuffling messages, for holes far longer than a usual block.

    A block can only have an inner hole if its times span one. Just those few are read again.
    """
    spans_hole = is_gap(F.min("earliest"), F.max("latest"), hole).alias("spans_hole")
    outlines = parts.groupBy(*BLOCK_KEY).agg(*_merged_bounds_aggregates(), spans_hole)
    suspects = outlines.filter("spans_hole").select(*BLOCK_KEY)
    if suspects.isEmpty():
        reread = line.limit(0)
    else:
        reread = line.join(broadcast_if_small(suspects), BLOCK_KEY, "left_semi")
    unbroken = outlines.filter(~F.col("spans_hole")).drop("spans_hole")
    return summarise_blocks(reread, hole).unionByName(
        unbroken.withColumn("inner_holes", F.lit(0)), allowMissingColumns=True
    )


def _with_cross_block_gaps(summaries: DataFrame, hole: timedelta) -> DataFrame:
    """Block summaries with the seam to the older block, and with totals of the newer blocks."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("block"))
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_holes = F.col("inner_holes") + F.col("seam_is_hole").cast("int")
    return (
        summaries.withColumns(
            {
                "seam_id": F.lead("last_id").over(newest_first),
                "seam_time": F.lead("last_time").over(newest_first),
            }
        )
        .withColumn(
            "seam_is_hole", is_gap(F.col("seam_time"), F.col("first_time"), hole)
        )
        .withColumns(
            {
                "messages_from_block_on": F.sum("block_messages").over(newest_first),
                "newer_holes": F.zeroifnull(F.sum(block_holes).over(newer)),
                "holes": F.sum(block_holes).over(whole),
            }
        )
    )


def get_latest_islands(summaries: DataFrame, hole: timedelta) -> DataFrame:
    """Per ticker: its messages and holes, and the start, end and size of its newest stretch.

    A single message spans nothing, so such a ticker has no start.
    """
    opens_stretch = F.col("seam_is_hole") | F.col("seam_id").isNull()
    start_id = F.coalesce("hole_id", F.when(opens_stretch, F.col("first_id")))
    start_time = F.coalesce("hole_time", "first_time")
    from_start_on = (
        F.col("messages_from_block_on") - F.coalesce("hole_place", F.lit(1)) + 1
    )
    spans_time = F.sum("block_messages") > 1
    return (
        _with_cross_block_gaps(summaries, hole)
        .groupBy("ticker")
        .agg(
            F.sum("block_messages").alias("messages"),
            F.max("holes").alias("holes"),
            F.when(spans_time, F.max(start_id)).alias("start_id"),
            F.when(spans_time, F.max_by(start_time, start_id)).alias("start_time"),
            F.max_by("last_time", "block").alias("end_time"),
            F.max_by(from_start_on, start_id).alias("stretch_messages"),
        )
    )


def resume_points(line: DataFrame, hole: timedelta) -> DataFrame:
    """Where mining should go on: just above the newest hole, or else at the oldest message.

    Only three messages of a block matter: its first, its last, and that above its newest hole.
    """
    time = F.col("message_time")
    older = F.lag(time).over(Window.partitionBy(*BLOCK_KEY).orderBy("id"))
    before_seam = F.lag("last_time").over(Window.partitionBy("ticker").orderBy("block"))
    return (
        line.repartition(*BLOCK_KEY)
        .withColumn("hole_id", F.when(is_gap(older, time, hole), F.col("id")))
        .groupBy(*BLOCK_KEY)
        .agg(*_block_bounds_aggregates(), *_latest_gap_aggregates())
        .withColumn("seam_is_hole", is_gap(before_seam, F.col("first_time"), hole))
        .withColumns(
            {
                "hole_id": F.expr(
                    "coalesce(hole_id, if(seam_is_hole, first_id, NULL))"
                ),
                "message_time": F.coalesce("hole_time", "first_time"),
            }
        )
        .groupBy("ticker")
        .agg(*_merged_bounds_aggregates(), *_latest_gap_aggregates())
        .selectExpr(
            "ticker",
            "if(block_messages > 1, coalesce(hole_id, first_id), NULL) AS resume_id",
            "if(block_messages > 1, coalesce(hole_time, first_time), NULL) AS resume_time",
            "if(block_messages > 1, if(hole_id IS NULL, 'oldest', 'gap'), 'single') AS reason",
        )
    )


def find_usable_windows(
    line: DataFrame, hole: timedelta, parts: DataFrame | None = None
) -> DataFrame:
    """Each ticker's history since its newest long break, which is the part worth analysing.

    Of a ``fine_timeline``, hardly any message is shuffled. A caller that has stored the ``outline``
    of its blocks, or of ``parts`` of them, can pass that and save a pass over the messages.
    """
    if parts is None:
        parts = materialize(line.groupBy(*BLOCK_KEY).agg(*outline()))
    return get_latest_islands(
        _summarise_blocks_for_long_gaps(line, hole, parts), hole
    ).select(
        "ticker",
        "start_time",
        "end_time",
        (F.col("holes") > 0).alias("after_gap"),
        F.col("stretch_messages").alias("messages"),
    )


def is_bar_in_window() -> Column:
    """Whether a bar lies between the dates on which a usable window starts and ends."""
    start, end = (F.col(name).cast("date") for name in ("start_time", "end_time"))
    return F.col("bar_date").between(start, end)


def with_price_days(windows: DataFrame, days: DataFrame) -> DataFrame:
    """Add to each ticker's window the number of price days inside it."""
    return (
        windows.join(days, "ticker", "left")
        .groupBy(*windows.columns)
        .agg(F.count_if(is_bar_in_window()).alias("price_days"))
    )


def with_message_positions(line: DataFrame, hole: timedelta) -> DataFrame:
    """Every message with its older neighbour and its place among its ticker's rows and holes.

    ``newest_no`` and ``newer_holes`` count from the newest message, ``stretch_no`` from the oldest.
    The messages are shuffled once: both sides of the join read the same exchange.
    """
    # The join would infer this filter for only one side, which would then shuffle on its own.
    line = line.filter("ticker IS NOT NULL AND id IS NOT NULL AND block IS NOT NULL")
    blocks = _with_cross_block_gaps(summarise_blocks(line, hole), hole)
    after_hole = F.when(F.col("place") == 1, F.col("seam_is_hole")).otherwise(
        F.col("after_hole")
    )
    newer_holes = F.col("newer_holes") + F.col("inner_holes") - F.col("holes_so_far")
    return (
        _with_intra_block_gaps(line, hole)
        .join(blocks, BLOCK_KEY)
        .select(
            *line.columns,
            F.coalesce("older_id", "seam_id").alias("older_id"),
            F.coalesce("older_time", "seam_time").alias("older_time"),
            after_hole.alias("after_hole"),
            (F.col("messages_from_block_on") - F.col("place") + 1).alias("newest_no"),
            newer_holes.alias("newer_holes"),
            (F.col("holes") - newer_holes + 1).cast("int").alias("stretch_no"),
        )
    )


def stretches(line: DataFrame, hole: timedelta) -> DataFrame:
    """The unbroken stretches of each ticker's history, with their id range, span and size."""
    return (
        with_message_positions(line, hole)
        .groupBy("ticker", "stretch_no")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("message_time").alias("first_time"),
            F.max("message_time").alias("last_time"),
            F.count("*").alias("messages"),
        )
    )


def compare_pause_scans(messages: DataFrame, pause: timedelta) -> DataFrame:
    """Each ticker's newest long pause, among all neighbours and among disjoint pairs only.

    The pairwise scan compares the newest message with the second, the third with the fourth, and
    so on. It is a spot check and overlooks a pause that falls between two pairs.
    """
    readable = F.col("readable")
    newest_first = Window.partitionBy("ticker").orderBy(readable == 0, F.desc("block"))
    before_seam = F.lead("last_time").over(newest_first)
    seam_id = F.when(is_gap(before_seam, F.col("first_time"), pause), F.col("first_id"))
    # Pairs begin at a block's odd places if an even number of messages is newer than the block.
    through_block = F.sum(readable).over(newest_first)
    inner_id = F.when((through_block - readable) % 2 == 0, F.col("odd_id"))
    paired = inner_id.otherwise(F.col("even_id")), F.when(
        through_block % 2 == 1, seam_id
    )
    gap_ids = {
        "pairwise_gap_id": F.greatest(*paired),
        "adjacent_gap_id": F.greatest("odd_id", "even_id", seam_id),
    }
    return (
        _find_pauses_by_parity(messages, pause)
        .withColumns(gap_ids)
        .groupBy("ticker")
        .agg(
            F.sum("messages").alias("messages"),
            F.min_by("first_stored_id", "ingest_seq").alias("first_stored_id"),
            *(F.max(name).alias(name) for name in gap_ids),
        )
    )


def _find_pauses_by_parity(messages: DataFrame, pause: timedelta) -> DataFrame:
    """Per block, its newest long pause at an odd and at an even place from its newest message.

    Unreadable messages are sorted last, so that the same pass can count them.
    """
    time = F.col("message_time")
    stored = with_costly(
        messages, "message_time", parse_created_at(F.col("created_at"))
    )
    narrow = stored.select("ticker", "id", "ingest_seq", time)
    newest_first = Window.partitionBy(*BLOCK_KEY).orderBy(time.isNull(), F.desc("id"))
    pause_id = F.when(is_gap(F.lead(time).over(newest_first), time, pause), F.col("id"))
    readable_id = "if(message_time IS NULL, NULL, id)"
    summary = _build_aggregates(
        messages="count(*)",
        readable="count(message_time)",
        ingest_seq="min(ingest_seq)",
        first_stored_id="min_by(id, ingest_seq)",
        first_id=f"min({readable_id})",
        first_time=f"min_by(message_time, {readable_id})",
        last_time=f"max_by(message_time, {readable_id})",
        odd_id="max(if(is_odd, pause_id, NULL))",
        even_id="max(if(is_odd, NULL, pause_id))",
    )
    return (
        with_id_block(narrow, messages, "ticker")
        .repartition(*BLOCK_KEY)
        .withColumns(
            {"pause_id": pause_id, "is_odd": F.row_number().over(newest_first) % 2 == 1}
        )
        .groupBy(*BLOCK_KEY)
        .agg(*summary)
    )


def compute_mining_progress(
    line: DataFrame, pause: timedelta, hole: timedelta, start: date, end: date
) -> DataFrame:
    """Per ticker: the newest long ``pause``, the resume point, and the dates that stretches cover.

    Only dates from ``start`` through ``end`` count. Stretches overlap where times run backwards.
    """
    after_pause = is_gap(F.col("older_time"), F.col("message_time"), pause)
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    # Joining the stretches that begin on one date leaves a ticker no more rows than the calendar.
    by_first_day = (
        with_message_positions(line, hole)
        .groupBy("ticker", "stretch_no")
        .agg(
            F.greatest(F.min("message_time").cast("date"), F.lit(start)).alias(
                "first_day"
            ),
            F.least(F.max("message_time").cast("date"), F.lit(end)).alias("last_day"),
            F.max(F.when(after_pause, F.col("id"))).alias("gap_id"),
            F.min("id").alias("first_id"),
            F.count("*").alias("messages"),
        )
        .groupBy("ticker", first_day)
        .agg(
            *(F.max(name).alias(name) for name in ("last_day", "gap_id", "first_id")),
            F.sum("messages").alias("messages"),
        )
    )
    in_order = Window.partitionBy("ticker").orderBy(first_day)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    counted_through = F.greatest(
        F.max(last_day).over(earlier), F.date_sub(first_day, 1)
    )
    new_days = F.greatest(F.datediff(last_day, counted_through), F.lit(0))
    return (
        by_first_day.withColumn("new_days", new_days)
        .groupBy("ticker")
        .agg(
            F.max("gap_id").alias("gap_id"),
            F.when(F.sum("messages") > 1, F.max("first_id")).alias("resume_id"),
            F.sum("new_days").alias("covered_days"),
        )
    )


def build_backfill_plan(line: DataFrame, days: DataFrame, hole: timedelta) -> DataFrame:
    """Every hole, newest first, with its cursor bounds and the price days that fall into it."""
    older = F.col("older_time")
    newer = F.col("message_time")
    holes = materialize(
        with_message_positions(line, hole)
        .filter("after_hole")
        .select(
            "ticker",
            F.col("id").alias("max_id"),
            "older_id",
            older.alias("from_time"),
            newer.alias("to_time"),
            whole_days(seconds_between(older, newer)).alias("gap_days"),
            (F.col("newer_holes") + 1).cast("int").alias("fill_order"),
            older.cast("date").alias("after_date"),
            newer.cast("date").alias("before_date"),
        )
    )
    span = ["ticker", "after_date", "before_date"]
    bounds = ["max_id", "older_id", "from_time", "to_time"]
    uncovered = _count_price_days_between(holes.select(*span).distinct(), days)
    return holes.join(uncovered, span).select(
        "ticker", *bounds, "gap_days", "price_days", "fill_order"
    )


def _count_price_days_between(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Price days strictly inside each span, as the difference of a running count at its ends."""
    ends = explode_variants(
        spans,
        spans.columns,
        [
            {"bar_date": F.col("after_date"), "sign": F.lit(-1)},
            {"bar_date": F.date_sub("before_date", 1), "sign": F.lit(1)},
        ],
    )
    through_date = Window.partitionBy("ticker").orderBy("bar_date")
    is_price_day = F.col("sign").isNull()
    return (
        ends.unionByName(days, allowMissingColumns=True)
        .withColumn("days_so_far", F.count_if(is_price_day).over(through_date))
        .filter(~is_price_day)
        .groupBy(*spans.columns)
        .agg(F.sum(F.col("sign") * F.col("days_so_far")).alias("price_days"))
    )
