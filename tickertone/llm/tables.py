"""Corpus table schemas, readers and document key helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.sources.tables import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@dataclass(frozen=True)
class Corpus:
    """Reader for a folder that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        return self._read("labels", LABELS_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", PAGES_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        return self._read("benchmark", BENCHMARK_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        return self._read("conversations", CONVERSATIONS_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, read at their stored precision."""
        return self.spark.read.parquet(f"{self.folder}/embeddings.parquet")

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)


def document_key(*content_cols: str) -> Column:
    """Build a compact join key so that per-document results can be shuffled without the text.

    The key is never null. Its content hash distinguishes documents with equal or null ids.
    """
    # Match the exact type the key has when read back from Parquet. Otherwise joins need a cast,
    # which stops Spark from recognizing that the texts are already partitioned by key.
    return F.struct("doc_id", F.xxhash64(*content_cols)).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per distinct ``key``, with the original columns in a ``document`` struct."""
    return docs.select(
        key.alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text wherever ``text`` is not null.

    If there is an ``n_chars`` field, it is updated to the length of the new text.
    """
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    document = F.col("document")
    for name in updates.keys() & df.schema["document"].dataType.names:
        document = document.withField(
            name, F.coalesce(updates[name], f"document.{name}")
        )
    return df.withColumn("new_text", text).select(document.alias("row")).select("row.*")
