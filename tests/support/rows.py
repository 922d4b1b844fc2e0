"""Builders for small test rows, DataFrames and input files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.sources import schemas

NOON = datetime(2016, 3, 7, 12)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)

TABLE_SCHEMAS = {
    "ticker_messages": schemas.TICKER_MESSAGES,
    "user_messages": schemas.USER_MESSAGES,
    "feed_replies": schemas.FEED_REPLIES,
    "price_bars": schemas.PRICE_DOWNLOADS,
    "symbol_pages": schemas.SYMBOL_PAGES,
    "store_collections": schemas.CATALOGUE,
    "list_lines": schemas.LIST_LINES,
}


def element(
    message_id: int | None,
    tag: str | None = "bullish",
    time: datetime | str | None = NOON,
    author: str | None = "ann",
    body: str | None = "text",
) -> dict:
    """Build a message in the feed's payload format."""
    created_at = (
        f"{time:%a, %d %b %Y %H:%M:%S} -0400" if isinstance(time, datetime) else time
    )
    return {
        "id": message_id,
        "author": author,
        "created_at": created_at,
        "sentiment": None if tag is None else {"class": tag},
        "body": body,
    }


def make_message(ticker: str, message_id: int, *args: object, **kwargs: object) -> dict:
    """Build a row of the ticker messages table."""
    return {
        "ingest_seq": message_id,
        "ticker": ticker,
        **element(message_id, *args, **kwargs),
    }


def make_reply(
    reply_id: int, ticker: str, content: list | str | None, **overrides: object
) -> dict:
    """Build a feed reply row from a list of messages or a raw payload."""
    payload = (
        json.dumps({"messages": content}) if isinstance(content, list) else content
    )
    row = {"reply_id": reply_id, "run_id": 1, "ticker": ticker, "fetched_at": NOON}
    return {**row, "max_id": None, "payload": payload, **overrides}


def make_bar(
    ticker: str,
    bar_date: date,
    open_price: float,
    close_price: float,
    **overrides: object,
) -> dict:
    """Build a downloaded price bar row."""
    return {
        "fetch_id": 1,
        "ticker": ticker,
        "bar_date": bar_date,
        "open_price": open_price,
        "high_price": max(open_price, close_price),
        "low_price": min(open_price, close_price),
        "close_price": close_price,
        "volume": 100,
        "fetched_at": NOON,
        **overrides,
    }


def make_page_snapshot(
    snapshot_id: int,
    ticker: str,
    watchers: object = 1,
    stream: str = "7",
    **overrides: object,
) -> dict:
    """Build a symbol page snapshot row."""
    html = f'<div data-id="{stream}"><a href="#" class="watchers-top">\n {watchers}\n</a></div>'
    row = {
        "snapshot_id": snapshot_id,
        "ticker": ticker,
        "url": "https://example.invalid/",
    }
    return {**row, "fetched_at": NOON, "html": html, **overrides}


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.TICKER_MESSAGES)


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_json(path: Path, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a folder as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def date_at_offset(days: int) -> date:
    """Return the date ``days`` days after Monday, 7 March 2016."""
    return NOON.date() + days * DAY


def make_daily_messages(ticker: str, codes_by_day: Mapping[int, str]) -> list[dict]:
    """Build messages at noon for each day offset: ``+`` is bullish, ``-`` bearish, ``.`` untagged."""
    tags = {"+": "bullish", "-": "bearish", ".": None}
    tag_time_pairs = (
        (tags[code], NOON + offset * DAY)
        for offset, codes in codes_by_day.items()
        for code in codes
    )
    return [
        make_message(ticker, message_id, *fields)
        for message_id, fields in enumerate(tag_time_pairs)
    ]


def make_daily_bars(
    ticker: str, close_prices: Iterable[float], start_offset: int = 0
) -> list[dict]:
    """Build price bars for consecutive days, each with an open price of 10."""
    return [
        make_bar(ticker, date_at_offset(offset), 10.0, price)
        for offset, price in enumerate(close_prices, start_offset)
    ]
