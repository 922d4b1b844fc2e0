"""Helpers for reading file streams and running streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.notices import log
from tickertone.sources import schemas
from tickertone.sources.message_store import MessageStore


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None,
    archive_dir: str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a directory and its subdirectories using an explicit schema."""
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    # By default Spark ignores a file that is copied in with a week-old modification time.
    return reader.option("maxFileAge", "36500d").load(source_dir)


def read_message_stream(
    spark: SparkSession,
    source_dir: str,
    files_per_batch: int | None,
    archive_dir: str | None,
) -> DataFrame:
    """Stream messages from a directory, or from a store's load files, whose paths are stable."""
    store = MessageStore(spark, source_dir)
    if store.exists():
        if archive_dir:
            raise ValueError(
                f"{source_dir} is a message store, whose files cannot be archived."
            )
        source_dir = store.loads.path
    return read_file_stream(
        spark, source_dir, schemas.TICKER_MESSAGES, files_per_batch, archive_dir
    )


def run(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    output_dir: str,
    poll_seconds: int | None,
) -> None:
    """Pass each batch's new or updated rows to ``write_batch``, resuming from the checkpoint."""
    run_with_batch_id(
        stream, lambda batch_df, _: write_batch(batch_df), output_dir, poll_seconds
    )


def run_with_batch_id(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    poll_seconds: int | None,
) -> None:
    """Like ``run``, but also pass the batch id, which is stable across replays."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    if any(operator.numRowsDroppedByWatermark for operator in state_operators):
        log.warning(
            "Some messages came later than allowed, and are not counted in %s",
            output_dir,
        )
