"""Test helpers and small corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import queries
from tickertone.llm.tables import DOCUMENTS_SCHEMA
from tickertone.plans.sql import load_sql_queries

HELD_OUT_DIR = Path(__file__).parent / "held_out"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key node bucket size digest fingerprint results document score spans found words origin offset
    piece pieces ids length number masked new_text features rule host n_tokens pass
    shard rank anchor removed n_words query queries terms item conversation segment rows faults
""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows that cover edge cases.

    Includes nulls in each column, empty and long texts, duplicate IDs and duplicate rows.
    """
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "web"),
        (None, "Ünïcode 😀 no\u00a0break ÉCOLE", "books"),
        (4, random_text(1, 30), "web"),
        (4, random_text(1, 30), "web"),
        (4, random_text(2, 40), None),
        (-(2**63), "two words", "Web"),
        (2**63 - 1, random_text(3, 20_000), "books"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = (
        (doc_id, text, "en", source[0] if source else "web", text and len(text))
        for doc_id, text, *source in rows
    )
    return make_df(
        spark, [(*row[:4], row[4] or None) for row in full_rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("clash")))


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the smallest ID in each row's connected component, checking all row index pairs."""
    components = [{i} for i in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]


def assert_query_matches_sql(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    """Assert that a corpus query matches the DuckDB result of the SQL query with the same name."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        sql_result = connection.sql(
            load_sql_queries(Path(queries.__file__).parent)[query_name]
        )
        expected_columns = sql_result.columns
        expected_rows = sql_result.fetchall()
    actual_df = getattr(queries, query_name)(spark, data_dir)
    assert expected_rows and actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
