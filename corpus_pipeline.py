"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the ``documents`` schema and pass extra columns through unchanged,
regardless of their names. Every stage processes texts without truncation and returns an empty
DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickertone.llm import packing, queries
from tickertone.llm.pii.redaction import redact
from tickertone.llm.simhash import drop_near_duplicates
from tickertone.llm.tables import Corpus
from tickertone.llm.toxicity import drop_toxic
from tickertone.session import build_session
from tickertone.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty
    texts are kept.
    """
    return drop_toxic(docs, queries.train_toxicity_model(Corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each SimHash cluster.

    Null IDs sort last, and exactly one row is kept among ties or duplicates. Null and empty texts
    are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags. No rows are dropped, and null and empty texts are unchanged."""
    return redact(docs, queries.train_pii_model(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, with one row per contiguous word span.

    Sampled rows keep their document's ID. A null source is treated as its own source, duplicate
    rows are counted separately, and texts with no words are dropped.
    """
    return queries.build_training_mix(docs).taken_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into pieces of token ``ids`` and assign each a sequence and offset.

    ``copy_id`` and ``piece`` form a unique key, even with duplicate rows and null IDs. A null or
    empty text yields only an EOS token. Use ``packing.build_sequences`` to convert the result into
    training rows.
    """
    return queries.pack_training_chunks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the training ``sequences`` table and a ``pieces`` table with their token lineage."""
    pieces_df = run(spark, data_dir)
    pieces_df.drop("ids").write.parquet(f"{output_dir}/pieces")
    packing.build_sequences(pieces_df).write.parquet(f"{output_dir}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tables sequences and pieces")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data, arguments.output)
