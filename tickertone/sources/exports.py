"""Text and CSV exports for end users and charting tools.

Each export has a fixed name in the output directory. It is written to a staging directory and
published only when complete, so a failed run leaves the previous version intact. Replaced exports
are archived under ``_replaced``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.sources.folders import create_directory, exists, mounted_path, rename
from tickertone.sources.tables import read_table

_TICKER_FILE_TEMPLATE = "ticker={}/part-00000.csv"
# Index of the exported tickers, stored in a directory that CSV readers ignore.
_TICKER_INDEX_PATH = "_index/tickers"
# The partition value Spark uses for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_Batches = Iterator[pa.RecordBatch]


def write_csv_per_ticker(
    rows: DataFrame, output: str, name: str, day: str
) -> DataFrame:
    """Write one CSV file per ticker, with a header and sorted by date, and read them back.

    ``rows`` must have at most one row per ticker and ``day``, so the date range bounds the file
    size. All other columns must be numeric.
    """
    spark = rows.sparkSession
    export_fn = _export_via_tasks if mounted_path(spark, output) else _export_via_hadoop
    # URL encoding preserves special characters on any file system and leaves plain tickers as is.
    exported = export_fn(
        rows.withColumn("ticker", F.url_encode("ticker")), output, name, day
    )
    decoded_ticker = F.coalesce(F.url_decode("ticker"), F.lit(""))
    return exported.withColumn("ticker", decoded_ticker).select(*rows.columns)


def write_csv(rows: DataFrame, output: str, name: str) -> None:
    """Write a report as CSV with a header."""
    publish_export(
        rows.sparkSession, output, name, rows.write.options(header=True, escape='"').csv
    )


def write_lines(lines: DataFrame, output: str, name: str) -> str:
    """Write a single text column, one value per line, and return the export path."""
    return publish_export(lines.sparkSession, output, name, lines.write.text)


def publish_export(
    spark: SparkSession, output: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Stage an export with ``write_fn``, publish it as ``name``, and return its path."""
    versioned_name = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{output}/_staged/{versioned_name}"
    export_path = f"{output}/{name}"
    write_fn(staging_path)
    if exists(spark, export_path):
        rename(spark, export_path, f"{output}/_replaced/{versioned_name}")
    rename(spark, staging_path, export_path)
    return export_path


def _repartition_by_ticker(rows: DataFrame) -> DataFrame:
    # Opening files dominates the cost, which Spark ignores when sizing tasks by bytes.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, "ticker")


def _export_via_hadoop(rows: DataFrame, output: str, name: str, day: str) -> DataFrame:
    spark = rows.sparkSession
    writer = (
        _repartition_by_ticker(rows)
        .sortWithinPartitions("ticker", day)
        .write.partitionBy("ticker")
    )
    export_path = publish_export(spark, output, name, writer.option("header", True).csv)
    # An explicit schema prevents a ticker such as 0000013 from being inferred as a number.
    return spark.read.schema(rows.schema).csv(export_path, header=True)


def _export_via_tasks(rows: DataFrame, output: str, name: str, day: str) -> DataFrame:
    """Match ``_export_via_hadoop``'s output on a mounted file system using direct I/O in tasks.

    On such file systems, Hadoop without its native library spawns a process for every directory,
    file and checksum, and Spark's reader collects the full file listing on the driver.
    """
    spark = rows.sparkSession
    value_schema = rows.drop("ticker").schema
    index_schema = "ticker string"
    escaped_ticker = F.expr("replace(replace(ticker, '%', '%25'), '*', '%2A')")
    csv_line = F.to_csv(F.struct(*value_schema.names)).alias("line")
    sorted_lines = F.sort_array(F.collect_list(F.struct(day, csv_line)))["line"]
    file_contents = (
        rows.withColumn(
            "ticker",
            F.when(escaped_ticker != "", escaped_ticker).otherwise(
                _HIVE_DEFAULT_PARTITION
            ),
        )
        .transform(_repartition_by_ticker)
        .groupBy("ticker")
        .agg(
            F.concat_ws(
                "\n", F.lit(",".join(value_schema.names)), sorted_lines, F.lit("")
            ).alias("text")
        )
    )

    def write_export(staging_path: str) -> None:
        create_directory(spark, staging_path)
        local_dir = mounted_path(spark, staging_path)
        file_contents.mapInArrow(
            _make_file_writer(local_dir), index_schema
        ).write.parquet(f"{staging_path}/{_TICKER_INDEX_PATH}")
        Path(local_dir, "_SUCCESS").touch()

    export_path = publish_export(spark, output, name, write_export)
    unescaped_ticker = F.when(
        F.col("ticker") != _HIVE_DEFAULT_PARTITION,
        F.expr("replace(ticker, '%25', '%')"),
    )
    return (
        read_table(spark, f"{export_path}/{_TICKER_INDEX_PATH}", index_schema)
        .mapInArrow(
            _make_file_reader(mounted_path(spark, export_path)),
            f"{index_schema}, text string",
        )
        .select(unescaped_ticker.alias("ticker"), F.split("text", "\n").alias("lines"))
        .select(
            "ticker", F.explode(F.slice("lines", 2, F.size("lines") - 2)).alias("line")
        )
        .select("ticker", F.inline(F.array(F.from_csv("line", value_schema.toDDL()))))
    )


def _make_file_writer(local_dir: str) -> Callable[[_Batches], _Batches]:
    def write_files(batches: _Batches) -> _Batches:
        for batch in batches:
            for ticker, text in zip(batch["ticker"], batch["text"]):
                file_path = Path(
                    local_dir, _TICKER_FILE_TEMPLATE.format(ticker.as_py())
                )
                file_path.parent.mkdir(exist_ok=True)
                # Tasks may run twice or fail midway, so write a temp file and rename it atomically.
                temp_path = file_path.with_name(f".{uuid.uuid4().hex}")
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(file_path)
            yield batch.select(["ticker"])

    return write_files


def _make_file_reader(local_dir: str) -> Callable[[_Batches], _Batches]:
    def read_files(batches: _Batches) -> _Batches:
        for batch in batches:
            for ticker in batch["ticker"].to_pylist():
                text = Path(local_dir, _TICKER_FILE_TEMPLATE.format(ticker)).read_text(
                    "utf-8"
                )
                yield pa.record_batch([[ticker], [text]], names=["ticker", "text"])

    return read_files
