"""Command-line interface: ``python -m tickertone COMMAND --option VALUE ...``.

Each job is exposed as a subcommand, with options generated from the job's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import exports, mining, predictions, refresh, reports
from tickertone.jobs.notices import log
from tickertone.plans.catalog import get_named_queries
from tickertone.session import build_session
from tickertone.streaming import attention as attention_streams
from tickertone.streaming import mining as mining_streams
from tickertone.streaming import sentiment as sentiment_streams


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query against a data directory."""
    return get_named_queries()[name](spark, data)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "ingest-feed": mining.ingest_feed,
    "ingest-until-duplicate": mining.ingest_until_duplicate,
    "scrape": mining.scrape_round,
    "backfill": mining.backfill_feed,
    "recover-from-users": mining.recover_from_users,
    "compact-store": mining.compact_store,
    "decode-feed": mining.decode_feed,
    "load-bars": refresh.load_bars,
    "refresh-sentiment": refresh.refresh_sentiment,
    "refresh-price-history": refresh.refresh_price_history,
    "price-history": reports.price_history,
    "price-sentiment-merge": reports.price_sentiment_merge,
    "growth": reports.growth,
    "smoothed-sentiment": reports.smoothed_sentiment,
    "mining-status": reports.mining_status,
    "top-tickers": reports.top_tickers,
    "top-watched": reports.top_watched,
    "fetch-ticker": reports.fetch_ticker,
    "fetch-user": reports.fetch_user,
    "check-lists": reports.check_lists,
    "export-sentiment": exports.export_sentiment,
    "export-activity": exports.export_activity,
    "export-chart-activity": exports.export_chart_activity,
    "export-active-users": exports.export_active_users,
    "export-user-sizes": exports.export_user_sizes,
    "export-parsed-messages": exports.export_parsed_messages,
    "forecast-direction": predictions.forecast_direction,
    "score-untagged": predictions.score_untagged,
    "tune-spans": predictions.tune_spans,
    "stream-ingest": mining_streams.ingest,
    "stream-feed-health": mining_streams.feed_health,
    "stream-resume-points": mining_streams.resume_points,
    "stream-daily-sentiment": sentiment_streams.daily_sentiment,
    "stream-rolling-sentiment": sentiment_streams.rolling_sentiment,
    "stream-price-sentiment": sentiment_streams.price_sentiment,
    "stream-top-watched": attention_streams.top_watched,
    "stream-activity-sessions": attention_streams.activity_sessions,
}


class _KeyValueAction(argparse.Action):
    """Collects ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=PATH pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, types.UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {types.NoneType}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": typing.get_args(annotation)[0]}
    if typing.get_origin(annotation) is Mapping:
        return {"nargs": "+", "action": _KeyValueAction, "metavar": "NAME=PATH"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        kwargs = _get_argparse_kwargs(parameter.annotation)
        if parameter.default is inspect.Parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        if job is run_query and parameter.name == "name":
            kwargs.update(
                choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
            )
        subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickertone", description="Message sentiment and price analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, save_path, show_rows = (
        options.pop(name) for name in ("command", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    result_df = COMMANDS[command](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    if show_rows:
        result_df.show(show_rows)
