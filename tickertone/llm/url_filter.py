"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Scoring is
a single pass without a shuffle, so it is unaffected by host skew.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.rows import with_costly
from tickertone.sources.scratch import new_scratch_path

THRESHOLD = 0.5
NGRAM_LENGTHS = (3, 4, 5)
NUM_HASHED_FEATURES = 1 << 16
REG_PARAM = 0.002


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict}.")


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or empty strings."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def train(labelled: DataFrame, reg_param: float = REG_PARAM) -> PipelineModel:
    """Fit the classifier on all rows where ``url`` and ``blocked`` are non-null.

    Raises ``ValueError`` unless those rows include both a blocked and an allowed URL.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    if examples.select("label").distinct().count() != 2:
        raise ValueError("Training needs both blocked and allowed URLs.")
    hashing_tf = HashingTF(
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
        inputCol="grams",
        outputCol="features",
    )
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    # A freshly fitted model references its session, which cannot be serialised to executors once it
    # has observed metrics. Saving and reloading the model drops that reference.
    path = new_scratch_path(labelled.sparkSession, "url-model")
    regression.fit(hashing_tf.transform(_with_ngrams(examples))).save(path)
    return PipelineModel([hashing_tf, LogisticRegressionModel.load(path)])


def with_verdict(
    pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The matching rule with the longest combined host and path takes precedence. Ties prefer the
    longer host, then block over allow. A URL with neither host nor path, including a null URL, has
    probability 0 and is allowed. All rows are preserved, including duplicates, and empty input
    returns no rows. Long URLs are scored in linear time without truncation.
    """
    scored = model.transform(
        _with_ngrams(pages.select(F.struct("*").alias("page"), "url"))
    )
    scored = scored.withColumn(
        "block_probability",
        F.when(F.concat("host", "path") == "", 0.0).otherwise(
            vector_to_array("probability")[1]
        ),
    )
    prediction = F.when(F.col("block_probability") >= THRESHOLD, "block").otherwise(
        "allow"
    )
    classified = with_costly(scored, "fit", _longest_matching_rule(rules)).withColumns(
        {
            "rule": F.concat("fit.host", "fit.path"),
            "verdict": F.coalesce("fit.verdict", prediction),
        }
    )
    page = F.col("page")
    for name in ("host", "path", "rule", "verdict", "block_probability"):
        page = page.withField(name, F.col(name))
    return classified.select(page.alias("page")).select("page.*")


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add host and path character n-grams. Separators become spaces to mark word boundaries."""

    def extract_ngrams(part: str, length: int) -> Column:
        padded = F.concat(F.lit(" "), F.lower(part), F.lit(" "))
        normalised = F.regexp_replace(padded, r"[ ./_-]+", " ")
        matches = F.regexp_extract_all(normalised, F.lit(f"(?s)(?=(.{{{length}}}))."))
        return F.transform(matches, lambda ngram: F.concat(F.lit(part[0]), ngram))

    ngrams = (
        extract_ngrams(part, length)
        for part in ("host", "path")
        for length in NGRAM_LENGTHS
    )
    return df.withColumns(parse_host_and_path(F.col("url"))).withColumn(
        "grams", F.concat(*ngrams)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    rule_array = F.from_json(
        F.lit(json.dumps(list(map(asdict, sorted_rules)))),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    dot = F.lit(".")

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(dot, "host").endswith(F.concat(dot, rule["host"]))
        return host_matches & F.col("path").startswith(rule["path"])

    return F.try_element_at(F.filter(rule_array, matches_url), F.lit(-1))
