"""Test token ids and counts against the Hugging Face tokenizers library."""

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tickertone.llm import queries, token_counts, tokenizer
from tickertone.llm.tables import Corpus

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer.get_default_path())
CACHING_TOKENIZER = tokenizer.CachingTokenizer(REFERENCE_TOKENIZER, cache_entries=50)
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'1²_.aÉ漢😀",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|",
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_token_ids_match(text):
    ids = reference_token_ids(text)
    assert CACHING_TOKENIZER.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12))
def test_token_ids_match_reference_for_arbitrary_text(fragments):
    assert_token_ids_match("".join(fragments))


def test_pre_tokenization_matches_reference_for_common_characters():
    for char in map(chr, range(0x2100)):
        text = f"a{char}a 1{char}1 .{char}. {char}{char} \n{char}"
        expected = [
            text[start:end]
            for _, (start, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert list(CACHING_TOKENIZER.pre_tokens(text)) == [expected]


def test_chunking_long_text_does_not_split_pre_tokens():
    assert_token_ids_match("it's  so \n\n long\n" * 20_000 + "x" * 70_000 + " 漢")


def test_sample_corpus_counts_match_reference_without_shuffle(spark, sample_data):
    rows = Corpus(spark, sample_data).documents.collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(reference_token_ids(row.text)))
        for row in rows
    ]
    result_df = queries.token_counts(spark, sample_data)
    assert_rows_equal(result_df, [(*row, row[2] > 1024) for row in counts])
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_length_table_contains_only_frequent_pre_tokens(spark):
    docs_df = documents(spark, [(1, "the zqxjv " * 9 + "😀" * 200)])
    table = token_counts.build_length_table(
        docs_df, tokenizer.share(spark), documents=1
    )
    lengths = table.lengths([" the", " zqxjv", " unseen", " " + "😀" * 200]).tolist()
    assert lengths == [1, len(reference_token_ids(" zqxjv")), 0, 0]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
@pytest.mark.parametrize("sample_documents", [0, 100])
def test_counts_do_not_depend_on_length_table(spark, rows, sample_documents):
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = token_counts.with_token_count(
        docs_df, sample_documents=sample_documents
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "n_tokens"),
        [(row[0], len(reference_token_ids(row[1]))) for row in rows],
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.share(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
