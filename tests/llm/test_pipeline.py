"""Test each corpus pipeline stage, with synthetic cases injected into the sample documents."""

import struct
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import edge_case_rows, documents, with_conflicting_columns
from tests.support.rows import make_df
from tickertone.llm import queries, tokenizer
from tickertone.llm.tables import LABELS_SCHEMA, Corpus
from tickertone.sources.scratch import materialize

CLEAN_TEXT = " ".join(f"the {i} of it." for i in range(300))
INJECTED_DOCS = [
    (9001, CLEAN_TEXT),
    (9002, CLEAN_TEXT.upper()),
    (9003, CLEAN_TEXT + " More."),
    (9004, "You stupid, worthless idiot."),
    (9005, "Write to ann@example.com"),
]


def test_each_stage_transforms_previous_stage_output(spark, sample_data):
    docs = Corpus(spark, sample_data).documents.union(
        documents(spark, INJECTED_DOCS + edge_case_rows())
    )
    docs = with_conflicting_columns(docs)
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_data)))
    _, non_toxic, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    def get_injected_texts(rows):
        return {
            row.doc_id: row.text for row in rows if row.doc_id in dict(INJECTED_DOCS)
        }

    def count_words(rows):
        return sum(len((row.text or "").encode().split()) for row in rows)

    assert get_injected_texts(non_toxic).keys() == {9001, 9002, 9003, 9005}
    assert get_injected_texts(deduplicated).keys() == {9001, 9005}
    assert get_injected_texts(redacted) == {9001: CLEAN_TEXT, 9005: "Write to <EMAIL>"}
    assert len(redacted) == len(deduplicated) > 0.7 * docs.count()
    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), abs=20)
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_written_sequences_decode_to_mixing_stage_output(spark, sample_data, tmp_path):
    corpus_pipeline.write_sequences(spark, sample_data, str(tmp_path))
    sequences = dict(
        spark.read.parquet(str(tmp_path / "sequences")).drop("offsets").collect()
    )
    pieces = spark.read.parquet(str(tmp_path / "pieces")).orderBy("piece").collect()
    assert len({(row.copy_id, row.piece) for row in pieces}) == len(pieces)
    tokens_by_copy = defaultdict(list)
    for row in pieces:
        token_ids = struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
        tokens_by_copy[row.doc_id, row.copy_id] += token_ids
    assert {token_ids.pop() for token_ids in tokens_by_copy.values()} == {
        queries.EOS_TOKEN_ID
    }

    stage_dfs = [Corpus(spark, sample_data).documents]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(spark, stage_dfs[-1], sample_data))
    decode = Tokenizer.from_file(tokenizer.get_default_path()).decode
    decoded = Counter(
        (doc_id, decode(token_ids, False))
        for (doc_id, _), token_ids in tokens_by_copy.items()
    )
    assert decoded == Counter(
        map(tuple, stage_dfs[-2].select("doc_id", "text").collect())
    )
    assert stage_dfs[-1].count() == len(pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
