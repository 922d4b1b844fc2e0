"""DataFrame reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimizer inlines a projected expression into every filter and projection that uses it,
    which doubles the cost of parsing. Wrapping it in a generator acts as an optimization barrier.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column evaluated once per row and drop the rows where it is null."""
    return with_costly(rows, name, value).filter(F.col(name).isNotNull())


def explode_variants(
    rows: DataFrame, keep_cols: Iterable[str], variants: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per variant.

    Variants must have the same column names and may use window functions.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    with_variants = rows.withColumn("_variants", F.array(*structs))
    # inline_outer avoids the optimizer's empty-array filter, which would build each array twice.
    return with_variants.select(*keep_cols, F.inline_outer("_variants"))
