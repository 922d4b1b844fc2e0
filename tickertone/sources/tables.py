"""Readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.sources import schemas


def read_table(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with an explicit schema, dropping any undeclared partition columns."""
    parsed_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(parsed_schema)
        .format(file_format)
        .load(path)
        .selectExpr(*parsed_schema.names)
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read ticker messages from a plain table or a ``MessageStore`` directory."""
    return read_table(spark, path, schemas.TICKER_MESSAGES)


def read_user_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored messages of followed users."""
    return read_table(spark, path, schemas.USER_MESSAGES)


def read_replies(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw feed replies from Parquet or JSON Lines files."""
    return read_table(spark, path, schemas.FEED_REPLIES, file_format)


def read_downloads(
    spark: SparkSession, path: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Read raw price bars, including overlaps and corrections, optionally filtered by ticker."""
    downloads = read_table(spark, path, schemas.PRICE_DOWNLOADS)
    if tickers is None:
        return downloads
    return downloads.filter(
        F.lower("ticker").isin([ticker.lower() for ticker in tickers])
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read symbol page snapshots."""
    return read_table(spark, path, schemas.SYMBOL_PAGES)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the collection names of the ticker and user stores."""
    return read_table(spark, path, schemas.CATALOGUE)


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained list as raw ``line_text`` rows, splitting only on line feeds."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line_text"))


def read_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union several text lists, tagging each raw line with its ``list_name``."""
    list_dfs = (
        read_list(spark, path).withColumn("list_name", F.lit(name))
        for name, path in paths.items()
    )
    return reduce(
        DataFrame.unionByName, list_dfs, create_empty_df(spark, schemas.LIST_LINES)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Tables:
    """Accessors for the input tables in a data directory, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("ticker_messages"))

    @property
    def user_messages(self) -> DataFrame:
        return read_user_messages(self.spark, self.path("user_messages"))

    @property
    def replies(self) -> DataFrame:
        return read_replies(self.spark, self.path("feed_replies"))

    @property
    def downloads(self) -> DataFrame:
        return read_downloads(self.spark, self.path("price_bars"))

    @property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("symbol_pages"))

    @property
    def catalogue(self) -> DataFrame:
        return read_catalogue(self.spark, self.path("store_collections"))

    @property
    def list_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("list_lines"), schemas.LIST_LINES)
