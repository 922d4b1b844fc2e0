"""Test URL rules on hand-written cases and the classifier on unseen URLs. All URLs are fake."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm.generated_urls import generate_labelled_urls
from tests.llm.support import HELD_OUT_DIR, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import examples, queries, url_filter
from tickertone.llm.queries import URL_RULES


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(examples.load_labelled_urls(spark))


def test_applies_longest_matching_rule_with_classifier_fallback(spark, model):
    long_path = "/news" * 20_000
    cases = [
        (
            "http://casino.example.com/de/",
            "casino.example.com",
            "/de/",
            "com/",
            "allow",
        ),
        (
            "http://M.Example.COM/en/1?x#y",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
        ("http://news.example.net/FR/", "news.example.net", "/FR/", None, "allow"),
        ("http://É.example.com?/en/", "É.example.com", "", None, "allow"),
        (
            "https://best-poker-casino.test/",
            "best-poker-casino.test",
            "/",
            None,
            "block",
        ),
        (f"http://example.org{long_path}", "example.org", long_path, None, "allow"),
        ("casino.example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:1] for case in cases], "url string")
    )
    verdicts_df = url_filter.with_verdict(pages_df, model, URL_RULES)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_classifier_accuracy_on_unseen_urls(spark):
    model = url_filter.train(generate_labelled_urls(spark))
    verdicts_df = url_filter.with_verdict(
        generate_labelled_urls(spark, size=900, seed=1), model
    )
    assert (
        verdicts_df.filter((F.col("verdict") == "block") == F.col("blocked")).count()
        > 0.93 * 900
    )


def test_built_in_model_precision_and_recall_on_held_out_urls(spark, model):
    predictions = url_filter.with_verdict(
        examples.load_labelled_urls(spark, HELD_OUT_DIR), model
    ).collect()
    expected_blocked = {row.url for row in predictions if row.blocked}
    predicted_blocked = {row.url for row in predictions if row.verdict == "block"}
    assert len(expected_blocked & predicted_blocked) >= 0.8 * len(predicted_blocked)
    assert len(expected_blocked & predicted_blocked) >= 0.7 * len(expected_blocked)


def test_rule_ties_prefer_longer_host_then_block(spark, model):
    rules = [
        ("block", "org", "/en"),
        ("allow", "a.org", "/"),
        ("block", "b"),
        ("allow", "b"),
    ]
    pages_df = make_df(spark, [("x://a.org/en",), ("x://b/",)], "url string")
    verdicts_df = url_filter.with_verdict(
        pages_df, model, [url_filter.Rule(*rule) for rule in rules]
    )
    assert_rows_equal(
        verdicts_df.select("rule", "verdict"), [("a.org/", "allow"), ("b/", "block")]
    )


def test_sample_pages_match_reference_with_custom_labels(spark, sample_data, tmp_path):
    def build_expected_row(page):
        _, host, path, *_ = urlsplit(page.url)
        host = host.lower()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        classifier_fallback = 0, None, "block" if path.startswith("/de/") else "allow"
        return (
            page.page_id,
            host,
            path,
            *max(matching_rules, default=classifier_fallback)[1:],
        )

    pages_df = spark.read.parquet(f"{sample_data}/pages.parquet")
    labels_path = str(tmp_path / "labels")
    pages_df.selectExpr("url", "url LIKE '%/de/%' AS blocked").write.parquet(
        labels_path
    )
    verdicts_df = queries.url_verdicts(spark, sample_data, labels_path).drop(
        "block_probability"
    )
    assert_rows_equal(verdicts_df, map(build_expected_row, pages_df.collect()))


def test_classifies_in_session_with_observed_metrics(spark):
    urls_df = generate_labelled_urls(spark.newSession(), size=30)
    urls_df.observe(Observation(), F.count("*")).collect()
    assert (
        len(url_filter.with_verdict(urls_df, url_filter.train(urls_df)).collect()) == 30
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        url_filter.with_verdict(
            make_df(spark, [], "url string"), model, URL_RULES
        ).collect()
        == []
    )


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        url_filter.train(
            make_df(
                spark,
                [("http://a/", True), (None, False)],
                "url string, blocked boolean",
            )
        )
