"""Skew-tolerant lag/lead, running totals and ranks for groups of any size.

A window partitioned by ticker sorts each ticker in one task. That is fine for daily rows, which
are bounded by the calendar, but one ticker may hold a third of all messages. These operators give
the same results using windows over bounded blocks, merged by a second window that reads only one
or two rows per block. Id block boundaries are sampled from the data, so both windows stay small
regardless of the id distribution.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.rows import with_costly
from tickertone.sources.scratch import materialize

# Ids are unique within a ticker, so a fixed-width block holds at most 2**22 rows per ticker.
ID_BLOCK_BITS = 22

_MAX_SAMPLED_BLOCKS = 65_536
# Oversample, because a single sample per block would give heavily skewed block sizes.
_SAMPLES_PER_BLOCK = 6


def get_id_block(id_col: Column, bits: int = ID_BLOCK_BITS) -> Column:
    """Return the index of an id's fixed-width block, which is stable across runs and batches."""
    return F.shiftright(id_col, bits)


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Sequence[int] | Sequence[list[int]],
) -> DataFrame:
    """Add the number of sorted ``boundaries`` below an integer or integer array, or 0 for null.

    Each binary search step is a separate column so that Spark can generate code for it.
    """
    data_type = (
        "array<array<bigint>>"
        if boundaries and isinstance(boundaries[0], list)
        else "array<bigint>"
    )
    steps, index_sql = {"_sought": value}, "0"
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints_sql = f"from_json('{list(boundaries[2**power - 1 :: 2 ** (power + 1)])}', '{data_type}')"
        step = F.expr(
            f"2 * {index_sql} + if(get({midpoints_sql}, {index_sql}) < _sought, 1, 0)"
        )
        index_sql = f"_found_{power}"
        steps[index_sql] = step
    return with_costly(
        df.withColumns(steps), output_col, F.expr(f"bigint({index_sql})")
    ).drop(*steps)


def with_id_block(df: DataFrame, messages: DataFrame, *keys: str) -> DataFrame:
    """Add ``block``, bucketing ``id`` so n messages form about sqrt(n) blocks of sqrt(n) rows.

    With ``keys``, a group is split only at boundaries sampled from its own messages. Hot keys are
    still spread evenly, while small groups stay intact instead of being scattered across blocks.
    """
    range_key = F.array(F.xxhash64(*keys), "id") if keys else F.col("id")
    range_keys_df = messages.select(range_key.alias("place"))
    row_count = range_keys_df.count()
    sample_size = _SAMPLES_PER_BLOCK * min(math.isqrt(row_count), _MAX_SAMPLED_BLOCKS)
    sample = range_keys_df.sample(
        sample_size / max(row_count, sample_size, 1), seed=0
    ).collect()
    boundaries = sorted(row.place for row in sample)[
        _SAMPLES_PER_BLOCK - 1 :: _SAMPLES_PER_BLOCK
    ]
    return with_bucket_index(df, "block", range_key, boundaries)


@dataclass(frozen=True, eq=False)
class BlockedOrder:
    """A per-group row ordering, split into contiguous blocks.

    ``keys`` must be non-null, ``order`` must be unique within a group, and ``block`` must be
    non-decreasing in ``order``. The choice of blocks affects only partitioning, never the result.
    """

    keys: Sequence[str]
    order: Column
    block: Column

    @classmethod
    def by_id(cls, *keys: str) -> BlockedOrder:
        """Order by ascending id (oldest first). Rows must already have their id ``block``."""
        return cls(keys, F.col("id"), F.col("block"))

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>``: the previous row's value, null on a group's first row."""
        return self._with_neighbour(df, columns, "previous", 1)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next_<column>``: the next row's value, null on a group's last row."""
        return self._with_neighbour(df, columns, "next", -1)

    def _with_neighbour(
        self, df: DataFrame, columns: Sequence[str], prefix: str, offset: int
    ) -> DataFrame:
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("_order")
        group_window = Window.partitionBy(*self.keys).orderBy("_order")
        lag_exprs = {f"{prefix}_{name}": F.lag(name, offset) for name in columns}
        lagged = self._placed(df).withColumns(
            {
                **{name: expr.over(block_window) for name, expr in lag_exprs.items()},
                "_looks_out": F.lag(F.lit(False), offset, True).over(block_window),
                "_seen_from_outside": F.lag(F.lit(False), -offset, True).over(
                    block_window
                ),
            }
        )
        boundary_rows = (
            lagged.filter(F.col("_looks_out") | F.col("_seen_from_outside"))
            .withColumns(
                {name: expr.over(group_window) for name, expr in lag_exprs.items()}
            )
            .filter("_looks_out")
        )
        return (
            lagged.filter(~F.col("_looks_out"))
            .unionByName(boundary_rows)
            .select(*df.columns, *lag_exprs)
        )

    def runs(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return the first row and ``run_length`` of each run of equal, non-null ``value_col``.

        ``next_run`` holds the first row of the following run, and is null for a group's last run.
        """
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("_order")
        full_block_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_order")
        row_struct = F.struct(*(name for name in df.columns if name not in self.keys))
        position = F.col("_place")
        partial_runs = (
            self._placed(df)
            .withColumns(
                {
                    "_place": F.row_number().over(block_window),
                    "_end": F.count("*").over(full_block_window) + 1,
                    "_continues": F.lag(value_col)
                    .over(block_window)
                    .eqNullSafe(F.col(value_col)),
                }
            )
            .filter(~F.col("_continues"))
            .withColumns(
                {
                    "run_length": F.coalesce(
                        F.lead(position).over(block_window), "_end"
                    )
                    - position,
                    "next_run": F.lead(row_struct).over(block_window),
                }
            )
        )
        # Only the first and last run in a block can span a block boundary.
        is_at_boundary = (position == 1) | F.col("next_run").isNull()
        equals_previous = (
            F.lag(value_col).over(group_window).eqNullSafe(F.col(value_col))
        )
        merged_runs = (
            partial_runs.filter(is_at_boundary)
            .withColumns(
                {
                    "_continues": (position == 1) & equals_previous,
                    "next_run": F.coalesce(
                        "next_run", F.lead(row_struct).over(group_window)
                    ),
                }
            )
            .withColumn("_run", F.count_if(~F.col("_continues")).over(group_window))
            .groupBy(*self.keys, "_run")
            .agg(
                F.min_by(row_struct, "_order").alias("_first"),
                F.sum("run_length").alias("run_length"),
                F.max_by("next_run", "_order").alias("next_run"),
            )
            .select("*", "_first.*")
        )
        columns = [*df.columns, "run_length", "next_run"]
        return (
            partial_runs.filter(~is_at_boundary)
            .select(*columns)
            .union(merged_runs.select(*columns))
        )

    def with_running(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        carried: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running totals and carried-forward values as new columns named by the mapping keys.

        Each of ``totals`` is summed up to and including the current row. Each of ``carried`` takes
        the last non-null value from the preceding rows. ``df`` should be cheap to read twice.
        """
        totals, carried = totals or {}, carried or {}
        block_key = [*self.keys, "_block"]
        preceding_frame = (Window.unboundedPreceding, -1)
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(*preceding_frame)
        )
        preceding_rows = (
            Window.partitionBy(*block_key)
            .orderBy("_order")
            .rowsBetween(*preceding_frame)
        )

        partitioned = self._placed(df).withColumns({**totals, **carried})
        block_aggregates = partitioned.groupBy(*block_key).agg(
            *(F.sum(name).alias(name) for name in totals),
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_order"))).alias(
                    name
                )
                for name in carried
            ),
        )
        opening_values = block_aggregates.select(
            *block_key,
            *(
                F.sum(name).over(preceding_blocks).alias(f"_opening_{name}")
                for name in totals
            ),
            *(
                F.last(name, ignorenulls=True)
                .over(preceding_blocks)
                .alias(f"_opening_{name}")
                for name in carried
            ),
        )
        running_exprs = {
            name: F.zeroifnull(f"_opening_{name}")
            + F.zeroifnull(F.sum(name).over(preceding_rows))
            + F.zeroifnull(name)
            for name in totals
        } | {
            name: F.coalesce(
                F.last(name, ignorenulls=True).over(preceding_rows), f"_opening_{name}"
            )
            for name in carried
        }
        return (
            partitioned.join(opening_values, block_key)
            .withColumns(running_exprs)
            .select(*df.columns, *running_exprs)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # Repartition explicitly: a window skips the shuffle if already partitioned by the keys.
        blocked = df.withColumns({"_block": self.block, "_order": self.order})
        return blocked.repartition(*self.keys, "_block")


def with_rank(
    df: DataFrame, order: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no``, a 1-based row number per group, for an ordering with no natural blocks.

    Range partitioning splits the rows evenly, including hot groups and ties. A row's rank is its
    position in its partition plus the group's rows in earlier partitions. ``keys`` must be non-null.
    """
    partition_key = [*keys, "_slice"]
    # Range boundaries are sampled, so materialize the sorted rows to keep both reads consistent.
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    offsets = sorted_df.groupBy(*partition_key).agg(
        (cumulative_count - F.max("_row")).alias("_offset")
    )
    return sorted_df.join(offsets, partition_key).select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias("rank_no")
    )
