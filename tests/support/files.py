"""Helpers for verifying file pruning and inspecting output files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq


@contextmanager
def unreadable_except(
    folder: Path, is_needed: Callable[[dict], bool]
) -> Iterator[float]:
    """Temporarily corrupt all Parquet files except visible ones with a row matching `is_needed`.

    Yields the fraction of visible rows made unreadable.
    """
    rows_by_file = {
        file: pq.ParquetFile(file).read().to_pylist()
        for file in list_visible_parquet_files(folder)
    }
    backups = {
        file: file.read_bytes()
        for file in folder.rglob("*.parquet")
        if not any(map(is_needed, rows_by_file.get(file, ())))
    }
    for file in backups:
        file.write_text("deliberately corrupted, so that reading it would fail")
    try:
        yield sum(len(rows_by_file.get(file, ())) for file in backups) / sum(
            map(len, rows_by_file.values())
        )
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


def list_visible_parquet_files(folder: Path) -> list[Path]:
    """List the Parquet files visible to readers, skipping underscore-prefixed files and folders."""
    return [
        file
        for file in sorted(folder.rglob("*.parquet"))
        if not any(name.startswith("_") for name in file.relative_to(folder).parts)
    ]


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text().splitlines()
    ]
