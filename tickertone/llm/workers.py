"""Helpers for running Python functions over Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickertone.operators.rows import with_costly
from tickertone.session import add_library_to_worker_path

_ROW_BATCH_SIZE = 64


def with_text_results(
    df: DataFrame,
    analyse: Callable[..., Iterable[tuple]],
    fields: str,
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``analyse`` as an Arrow UDF and add the columns in the DDL string ``fields``.

    For each batch, ``analyse`` receives one iterator per column in ``texts``, with nulls replaced
    by empty strings, and returns one tuple per row. No other column leaves the JVM.
    """
    add_library_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(fields)
    result_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def analyse_udf(*columns: pa.Array) -> pa.Array:
        # Convert in chunks: Python objects use far more memory, which the worker does not release.
        results = iter(analyse(*map(_iter_texts, columns)))
        arrays = [pa.array([], result_type)]
        while chunk := list(islice(results, _ROW_BATCH_SIZE)):
            arrays.append(pa.array(chunk, result_type))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(arrays)

    temp_col = "_" * max(map(len, df.columns)) + "results"
    return (
        with_costly(
            df, temp_col, analyse_udf(*(F.col(text).cast("string") for text in texts))
        )
        .withColumns({name: F.col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group by ``key`` and apply ``transform``. The caller must bound the group size."""
    add_library_to_worker_path(df.sparkSession)
    return df.groupBy(key).applyInArrow(transform, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    transform: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``transform``. The caller must bound the group sizes."""
    add_library_to_worker_path(left.sparkSession)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(transform, schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    results_at_once: int = 1024,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which may yield any number of rows."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(_iter_rows(batches)))
        while chunk := list(islice(results, results_at_once)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    return map_batches(df, transform_batches, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    return (value.as_py() or "" for value in texts)
