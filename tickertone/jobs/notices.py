"""Warnings and reports for input that a job skipped."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.sources.exports import write_lines

log = logging.getLogger("tickertone")


def report_problem_names(
    names_df: DataFrame, problem: str, output: str, report_name: str
) -> None:
    """Export the affected names as ``report_name`` and, if there are any, log their count."""
    path = write_lines(names_df, output, report_name)
    if count := names_df.sparkSession.read.text(path, lineSep="\n").count():
        log.warning("%s: %d, listed in %s", problem, count, path)


def warn_about_unknown(
    requested_names: Sequence[str] | None,
    known_df: DataFrame,
    entity_type: str = "tickers",
) -> None:
    """Warn about requested names that, once lowercased, are missing from ``known_df``."""
    if requested_names:
        names = {name.lower() for name in requested_names}
        matched_rows = known_df.filter(known_df[0].isin(names)).distinct().collect()
        if unknown_names := names - {row[0] for row in matched_rows}:
            log.warning("Unknown %s: %s", entity_type, ", ".join(sorted(unknown_names)))
