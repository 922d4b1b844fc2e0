"""Detect credentials in text and classify them by the number of owners that share them.

A key that appears under many owners is treated as a documentation example. A high-entropy key
with a single owner is probably live, regardless of how many repositories contain it. The scan uses
only built-in Spark functions, and secrets are hashed before they leave the scanning task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join
from tickertone.llm.tables import document_key
from tickertone.operators.rows import with_costly
from tickertone.sources.scratch import materialize

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 3
MIN_ENTROPY_BITS = 3.0

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxxx"
)


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` holds a secret of at least ``min_length`` characters.

    Matches from a ``tentative`` detector are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?=[PSTApsta])(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Published token formats, passwords inside URLs, and the first line of a private key's body.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "prefixed",
        r"(?=[gxsrA][hloIk])(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)"
        r"[A-Za-z0-9_-]{16,}",
        tentative=True,
    ),
    Detector("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{20,})", group=1, tentative=True),
    Detector("url", r"://[^\s:/@]+:([^\s/@]{8,})@", group=1, tentative=True),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]{40,})",
        group=1,
        tentative=True,
    ),
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    min_example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then detector order.

    Each finding has the ``start`` and ``end`` of the full match (code points, end exclusive), its
    ``kind``, the number of ``owners`` and ``repositories`` with the same secret across ``docs``,
    and a ``verdict``:

    * ``example``: meets both ``min_example_owners`` and ``min_example_repositories``;
    * ``weak``: not an example, but a placeholder or low-entropy value;
    * ``live``: high entropy, with a single owner;
    * ``shared``: high entropy, with a few owners.

    A null owner or repository counts as one distinct value. Null and empty texts have no findings.
    Duplicate rows are preserved but do not affect the counts. Long texts are scanned in full, and
    empty input returns no rows.
    """
    kinds = F.lit([detector.kind for detector in detectors])
    is_tentative = F.lit([detector.tentative for detector in detectors])[
        F.col("detector")
    ]
    scanned = materialize(_run_detectors(docs, owner_col, repository_col, detectors))
    candidates = materialize(_locate_matches(scanned))
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "weak")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        "start", "detector", "end", "kind", "owners", "repositories", "verdict"
    )
    sorted_findings = F.sort_array(F.collect_list(finding))
    findings = (
        candidates.join(
            prepare_for_skew_join(_count_secret_owners(candidates)), "secret"
        )
        .withColumns({"verdict": verdict, "kind": kinds[F.col("detector")]})
        .filter(~is_tentative | (F.col("verdict") == "live"))
        .groupBy("key")
        .agg(
            F.transform(sorted_findings, lambda x: x.dropFields("detector")).alias(
                "findings"
            )
        )
    )
    return scanned.join(prepare_for_skew_join(findings), "key", "left").select(
        "key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _run_detectors(
    docs: DataFrame, owner_col: str, repository_col: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one narrow row per document with the matches from all detectors."""
    keyed_docs = docs.select(
        document_key("text", owner_col, repository_col).alias("key"),
        F.xxhash64(owner_col).alias("owner"),
        F.xxhash64(repository_col).alias("repository"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    raw_matches = F.array(
        *(F.regexp_extract_all("text", F.lit(d.pattern), 0) for d in detectors)
    )
    matches = (
        _describe_matches(F.col("found")[index], index, d)
        for index, d in enumerate(detectors)
    )
    return with_costly(keyed_docs, "found", raw_matches).select(
        "key", "owner", "repository", F.concat(*matches).alias("matches")
    )


def _describe_matches(
    matches: Column, detector_index: int, detector: Detector
) -> Column:
    """Return each match's ``gap`` from the previous match, its ``length`` and its secret digest."""

    def describe_match(pair: Column, match_index: Column) -> Column:
        secret = F.regexp_extract(pair["match"], detector.pattern, detector.group)
        return F.struct(
            F.lit(detector_index).alias("detector"),
            match_index.alias("place"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            _digest_secret(secret, detector.min_length).alias("value"),
        )

    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
    pairs = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
    return F.when(F.size(matches) > 0, F.transform(pairs, describe_match)).otherwise(
        F.array()
    )


def _digest_secret(secret: Column, min_length: int) -> Column:
    """Return a secret's hash and ``looks_random`` flag, or null if shorter than ``min_length``."""

    def build_digest(value: Column) -> Column:
        looks_random = (_shannon_entropy(value) >= MIN_ENTROPY_BITS) & ~value.rlike(
            _PLACEHOLDER_PATTERN
        )
        return F.when(
            F.length(value) >= min_length,
            F.struct(
                F.unhex(F.sha2(value, 256)).alias("secret"),
                looks_random.alias("looks_random"),
            ),
        )

    # Bind the secret to a lambda argument so it is extracted once rather than at every use.
    return F.transform(F.array(secret), build_digest)[0]


def _shannon_entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""
    probabilities = F.transform(
        F.array_distinct(F.split(value, "")),
        lambda char: 1
        - F.try_divide(F.length(F.replace(value, char)), F.length(value)),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with offsets from a running sum of gap and match lengths."""
    running_window = Window.partitionBy("key", "detector").orderBy("place")
    return (
        scanned.filter(F.size("matches") > 0)
        .dropDuplicates(["key"])
        .select("key", "owner", "repository", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(F.col("value").isNotNull())
        .select("key", "owner", "repository", "detector", "start", "end", "value.*")
    )


def _count_secret_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret, aggregating in stages to avoid skew."""
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
