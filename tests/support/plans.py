"""Capture the intermediate DataFrames that a job materializes and reads back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def written_steps() -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written as Parquet within the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs
