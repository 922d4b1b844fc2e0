"""Queries that run each corpus operator on a full table in a data directory.

All queries use production settings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import mixing, packing, secret_scan, simhash, toxicity, url_filter
from tickertone.llm.conversation_repair import repair_conversations
from tickertone.llm.edit_embedding import cluster_near_duplicates
from tickertone.llm.examples import load_annotated_sentences, load_labelled_urls
from tickertone.llm.pii import redaction
from tickertone.llm.signature_search import build_index
from tickertone.llm.substring_dedup import remove_duplicate_substrings
from tickertone.llm.tables import Corpus
from tickertone.llm.token_counts import with_token_count
from tickertone.llm.vector_dedup import find_near_duplicate_vectors

EOS_TOKEN_ID = 2
NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RECIPE = mixing.MixConfig(volume=1.5, max_repeats=2)
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edit fingerprint and its near-duplicate cluster by edit distance."""
    return cluster_near_duplicates(Corpus(spark, data_dir).documents)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    corpus = Corpus(spark, data_dir)
    scored = toxicity.with_toxicity(corpus.documents, train_toxicity_model(corpus))
    offsets = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("offending"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the training sequence length."""
    return with_token_count(Corpus(spark, data_dir).documents).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > packing.SEQUENCE_TOKENS).alias("over_limit"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag each group's representative."""
    groups = find_near_duplicate_vectors(Corpus(spark, data_dir).embeddings)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating sources as owners and documents as repositories."""
    kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    findings = F.col("findings")
    return secret_scan.scan_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *_span_summary_columns(
            findings, F.filter(findings, lambda span: span["kind"].isin(kinds)), kinds
        ),
        *_counts(findings, "verdict", ["live", "shared", "example", "weak"]),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(Corpus(spark, data_dir).documents).usage()


def personal_data(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Return each document's PII spans. Counts include only strict (``is_certain``) matches.

    ``labels`` is an optional path to a training table that replaces the built-in examples.
    """
    spans = F.col("spans")
    strict_spans = F.filter(spans, lambda span: span["is_certain"])
    model = train_pii_model(spark, labels)
    scanned = redaction.with_pii_spans(Corpus(spark, data_dir).documents, model)
    return scanned.select(
        "doc_id",
        *_span_summary_columns(spans, strict_spans, ["email", "ip", "card", "phone"]),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule, if any.

    ``labels`` is an optional path to a training table that replaces the built-in examples.
    """
    pages = Corpus(spark, data_dir).pages.select("page_id", "url")
    model = url_filter.train(
        spark.read.parquet(labels) if labels else load_labelled_urls(spark)
    )
    return url_filter.with_verdict(pages, model, URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    chunks = packing.split_into_pieces(Corpus(spark, data_dir).documents, EOS_TOKEN_ID)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words substring deduplication removes from each document, and hash the rest."""
    normalized = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized, F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item to check for contamination."""
    corpus = Corpus(spark, data_dir)
    return build_index(corpus.documents).search(corpus.benchmark)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make it well-formed."""
    return repair_conversations(Corpus(spark, data_dir).conversations).turns()


def train_toxicity_model(corpus: Corpus) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout fold."""
    return toxicity.train(corpus.documents, corpus.labels.filter(~_is_held_out()))


def train_pii_model(
    spark: SparkSession, labels: str | None = None
) -> redaction.PiiModel:
    """Train the PII model on a table of annotated texts, defaulting to the built-in sentences."""
    return redaction.train(
        spark.read.parquet(labels) if labels else load_annotated_sentences(spark)
    )


def build_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus word count, using each word at most twice."""
    return mixing.plan_mix(docs, mixing.weight_round_robin(SOURCE_WEIGHTS), MIX_RECIPE)


def pack_training_chunks(docs: DataFrame) -> DataFrame:
    """Return packed chunks with token ``ids``. ``copy_id`` distinguishes rows sharing a doc_id."""
    copies = docs.withColumn("copy_id", F.monotonically_increasing_id())
    chunks = packing.split_into_pieces(copies, EOS_TOKEN_ID, carried=["copy_id"])
    return packing.pack_pieces(chunks).withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    """Check whether ``doc_id`` is in the evaluation fold. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)


def _span_summary_columns(
    spans: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def serialize_spans(array: Column) -> Column:
        parts = F.transform(
            array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return [
        *_counts(base_spans, "kind", kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def _counts(spans: Column, field: str, values: Iterable[str]) -> list[Column]:
    return [
        (F.size(spans) - F.size(F.array_remove(spans[field], value)))
        .cast("bigint")
        .alias(f"n_{value}")
        for value in values
    ]
