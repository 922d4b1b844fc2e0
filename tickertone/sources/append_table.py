"""An append-only Parquet table with numbered loads to support incremental reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.folders import list_child_names, is_complete
from tickertone.sources.tables import create_empty_df

_LOAD_PREFIX = "load="


@dataclass(frozen=True)
class AppendTable:
    """A single-writer Parquet table partitioned by ``load``, the sequential id of each append."""

    spark: SparkSession
    path: str
    schema: str
    write_options: Mapping[str, str] = field(default_factory=dict)

    def last_load(self) -> int:
        """Return the latest load id, or 0 if there are no loads."""
        partition_names = (
            name
            for name in list_child_names(self.spark, self.path)
            if name[0] not in "._"
        )
        return max(
            (int(name.removeprefix(_LOAD_PREFIX)) for name in partition_names),
            default=0,
        )

    def last_settled_load(self) -> int:
        """Return the id of the latest immutable load: one that is complete or has a successor."""
        last_load_id = self.last_load()
        return (
            last_load_id
            if is_complete(self.spark, self.folder(last_load_id))
            else max(last_load_id - 1, 0)
        )

    def read(self, first: int, last: int) -> DataFrame:
        """Read an inclusive range of loads without listing the others. Raise if any is missing."""
        load_paths = [
            self.folder(load_id) for load_id in range(max(first, 1), last + 1)
        ]
        if not load_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*load_paths)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as a new load and return the load id."""
        load_id = self.last_load() + 1
        df.write.options(**self.write_options).parquet(self.folder(load_id))
        return load_id

    def folder(self, load_id: int) -> str:
        return f"{self.path}/{_LOAD_PREFIX}{load_id}"
