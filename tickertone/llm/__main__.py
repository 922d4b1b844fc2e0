"""Run one corpus query and save its result: ``python -m tickertone.llm QUERY DATA OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tickertone.llm import queries
from tickertone.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.edit_near_copies,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.secret_findings,
        queries.personal_data,
        queries.token_counts,
        queries.source_mix,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.benchmark_matches,
        queries.repaired_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickertone.llm", description="Run one corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="folder that holds each table as <name>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--labels", help="table for url_verdicts or personal_data to learn from"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    query_kwargs = {"labels": args.labels} if args.labels else {}
    if query_kwargs and "labels" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} takes no labels")
    query(build_session(), args.data, **query_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
