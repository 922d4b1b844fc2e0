"""A partitioned Parquet table that is updated by rewriting the partitions affected by a batch."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from tickertone.sources import folders
from tickertone.sources.scratch import cached, materialize
from tickertone.sources.tables import create_empty_df
from tickertone.sources.ticker_layout import (
    BUCKET_COLUMN,
    MAX_PERIOD,
    PERIOD_COLUMN,
    PartitionLayout,
    get_ticker_bucket,
    repartition_and_sort,
)

PARTITION_COLUMNS = [BUCKET_COLUMN, PERIOD_COLUMN]

# Compaction rewrites partitions whose average file size is below this threshold.
SMALL_FILE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table whose current rows can be read directly with ``spark.read.parquet``.

    If ``key`` is set, rows are unique by it and keys are never null. Lookup DataFrames passed to
    the methods should be cheap to evaluate twice, as Spark also uses them for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    layout: PartitionLayout = PartitionLayout()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def is_blank(self) -> bool:
        """Return True if no rows have been written yet."""
        return not self._buckets()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, optionally semi-joined to ``matching``, which must include ``ticker``."""
        if matching is None:
            return self._scan().select(*self._columns)
        return self.read_near(matching).join(matching, matching.columns, "left_semi")[
            self._columns
        ]

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions ``df`` maps to, or whole buckets if it lacks the layout column."""
        layout = self.layout
        period_cols = [layout.period_of(layout.position).alias(PERIOD_COLUMN)] * (
            layout.along in df.columns
        )
        return self._partitions(df.select(self._each_bucket(), *period_cols))[
            self._columns
        ]

    def read_tickers(self, tickers: Sequence[str]) -> DataFrame:
        """Read the rows for a small set of tickers without listing files in other buckets."""
        ticker_col = F.explode(F.lit(list(tickers)).cast("array<string>")).alias(
            "ticker"
        )
        buckets_df = (
            self.spark.range(1, numPartitions=1)
            .select(ticker_col)
            .select(self._each_bucket())
        )
        buckets = {row[BUCKET_COLUMN] for row in buckets_df.collect()} & set(
            self._buckets()
        )
        df = self._scan(
            [f"{self.path}/{BUCKET_COLUMN}={bucket}" for bucket in sorted(buckets)]
        )
        return df.filter(F.col("ticker").isin(list(tickers)))[self._columns]

    def read_spans(self, spans: DataFrame) -> DataFrame:
        """Read the rows within ``spans`` (at most one span per ticker), joined to their span."""
        layout = self.layout
        low = F.col("low")
        high = F.col("high")
        last_period = F.when(high.isNull(), MAX_PERIOD).otherwise(
            layout.period_of(high)
        )
        periods = F.explode(F.sequence(layout.period_of(low), last_period)).alias(
            PERIOD_COLUMN
        )
        df = self._partitions(
            spans.select("ticker", periods).select(self._each_bucket(), PERIOD_COLUMN)
        )
        is_outside = (layout.position < low) | (layout.position > high)
        return (
            df[self._columns].join(spans, "ticker").filter(~is_outside.eqNullSafe(True))
        )

    def read_around(self, spans: DataFrame, before: int, after: int) -> DataFrame:
        """Read each ticker's span plus at least ``before`` preceding and ``after`` following rows.

        ``side`` is -1 before a span, 0 inside and 1 after it. Neighbouring rows are first looked up
        within a quarter of a period. If a ticker has too few rows on one side, its full history on
        that side is read.
        """
        position = self.layout.position
        low = F.col("low")
        high = F.col("high")
        side = (
            F.when(position < F.col("start"), -1)
            .when(position > F.col("end"), 1)
            .otherwise(0)
        )
        margin = self.layout.period_length // 4
        padded_spans = materialize(spans).withColumns(
            {"start": low, "end": high, "low": low - margin, "high": high + margin}
        )
        neighbour_counts = (
            self.read_spans(padded_spans)
            .groupBy("ticker")
            .agg(
                F.count_if(side < 0).alias("earlier"),
                F.count_if(side > 0).alias("later"),
            )
        )
        bounds = {
            "low": F.when(F.zeroifnull("earlier") >= before, low),
            "high": F.when(F.zeroifnull("later") >= after, high),
        }
        expanded_spans = materialize(
            padded_spans.join(neighbour_counts, "ticker", "left").withColumns(bounds)
        )
        return self.read_spans(expanded_spans).select(
            *self._columns, side.alias("side")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not atomic: an interruption may leave a partial write."""
        self.recover()
        # With the default attempt id, Spark would also commit leftover task output of a failed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        self._writer(self.layout.placed(df)).options(**attempt_options).parquet(
            self.path, mode="append"
        )

    def append_absent(self, df: DataFrame) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.recover()
        self.append(df.join(self.read_near(df), list(self.key), "left_anti"))

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        position: Sequence[int] = (),
    ) -> None:
        """Idempotently insert or replace rows. ``df`` must have at most one row per key.

        Keys of rows that match ``remove_if`` are deleted. ``position`` is an input offset that is
        committed with the rows, so the writer can later tell how much of its input it has applied.
        """
        self.recover()
        is_deleted = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        with cached(
            df.select(*self._columns, is_deleted.alias("_removed"))
        ) as changes_df:
            unchanged_df = self.read_near(changes_df).join(
                changes_df, list(self.key), "left_anti"
            )
            upserts_df = changes_df.filter(~F.col("_removed"))[self._columns]
            staging_path = self._draft(
                self.layout.placed(unchanged_df.unionByName(upserts_df))
            )
            if remove_if is not None:
                # A partition whose rows were all deleted is replaced by an empty one.
                partitions_with_deletes = self.layout.placed(
                    changes_df.filter("_removed")
                )[PARTITION_COLUMNS].distinct()
                for bucket, period in partitions_with_deletes.collect():
                    folders.create_directory(
                        self.spark,
                        f"{staging_path}/{BUCKET_COLUMN}={bucket}/{PERIOD_COLUMN}={period}",
                    )
        if position:
            folders.create_directory(
                self.spark,
                f"{staging_path}/_input/position/{'_'.join(map(str, position))}",
            )
        folders.replace_partitions(self.spark, self.path, staging_path)

    def position(self) -> list[int]:
        """Return the last input offset committed by an upsert. Only the writer should call this."""
        self.recover()
        names = folders.list_child_names(self.spark, f"{self.path}/_input/position")
        return [int(part) for name in names for part in name.split("_")]

    def compact(self) -> tuple[int, int]:
        """Compact small files within each partition and return the file counts before and after.

        The old files are replaced only after the new ones match their row count and checksum.
        """
        self.recover()
        initial_file_count = len(self._scan().inputFiles())
        if initial_file_count:
            files_df = self.spark.read.format("binaryFile").load(self.path)
            excess_files = F.count("*") - F.ceil(F.sum("length") / SMALL_FILE_BYTES)
            partitions_to_compact = (
                files_df.groupBy(*PARTITION_COLUMNS)
                .agg(excess_files.alias("spare"))
                .filter("spare > 0")
            )
            df = self._partitions(materialize(partitions_to_compact[PARTITION_COLUMNS]))
            staging_path = self._draft(df)
            if _compute_checksum(
                self.spark.read.schema(df.schema).parquet(staging_path)
            ) != _compute_checksum(df):
                raise RuntimeError(
                    f"{staging_path} does not hold the rows that it was to replace."
                )
            folders.replace_partitions(self.spark, self.path, staging_path)
        return initial_file_count, len(self._scan().inputFiles())

    def recover(self) -> None:
        """Complete an interrupted partition replacement. Only the writer should call this."""
        folders.finish_partition_replacement(self.spark, self.path)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the session catalog for SQL queries."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._stored_schema}) USING parquet "
            f"PARTITIONED BY ({BUCKET_COLUMN}, {PERIOD_COLUMN}) LOCATION :path",
            {"name": name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(name)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {BUCKET_COLUMN} string, {PERIOD_COLUMN} int"

    def _buckets(self) -> list[str]:
        names = [
            name
            for name in folders.list_child_names(self.spark, self.path)
            if name[0] not in "._"
        ]
        if not all(name.startswith(f"{BUCKET_COLUMN}=") for name in names):
            raise ValueError(
                f"{self.path} holds other data than a table of ticker buckets."
            )
        return [name.removeprefix(f"{BUCKET_COLUMN}=") for name in names]

    def _each_bucket(self) -> Column:
        """Explode a row into its bucket for every bucket count the table has been written with."""
        bucket_counts = {
            self.layout.buckets,
            *(int(name.partition("of")[2]) for name in self._buckets()),
        }
        return F.explode(
            F.array(*(get_ticker_bucket(F.lit(count)) for count in bucket_counts))
        ).alias(BUCKET_COLUMN)

    def _scan(self, paths: list[str] | None = None) -> DataFrame:
        if paths == [] or self.is_blank():
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(paths or [self.path]))

    def _partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions listed in ``partitions_df`` using dynamic partition pruning."""
        # A composite key keeps buckets and periods paired; the layout bounds its cardinality.
        partition_key = F.concat_ws("/", *partitions_df.columns)
        # Spark always prunes on a subquery, but does not prune on a join if the batch is cached.
        target_keys = partitions_df.agg(F.collect_set(partition_key)).scalar()
        return self._scan().filter(F.array_contains(target_keys, partition_key))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = repartition_and_sort(
            df[self._columns + PARTITION_COLUMNS],
            PARTITION_COLUMNS,
            self.layout.position,
        )
        return sorted_df.write.options(**self.write_options).partitionBy(
            *PARTITION_COLUMNS
        )

    def _draft(self, df: DataFrame) -> str:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        self._writer(df).parquet(staging_path)
        return staging_path


def _compute_checksum(df: DataFrame) -> tuple:
    hash_inputs = (
        expr
        for column in df.schema
        for expr in _null_safe_hash_inputs(df[column.name], column.dataType)
    )
    hashes_df = df.select(
        F.xxhash64(*hash_inputs).cast("decimal(28, 0)").alias("digest")
    )
    return hashes_df.agg(F.count("*"), F.sum("digest")).first()


def _null_safe_hash_inputs(value: Column, kind: DataType) -> Iterator[Column]:
    """Yield each value and nested field with a null indicator, because hashing skips nulls."""
    yield value.isNull()
    if isinstance(kind, StructType):
        for struct_field in kind:
            yield from _null_safe_hash_inputs(
                value[struct_field.name], struct_field.dataType
            )
    else:
        yield value if isinstance(kind, AtomicType) else F.to_json(value)
