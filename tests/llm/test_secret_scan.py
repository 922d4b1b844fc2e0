"""Test secret spans against a regex reference, and owner-based verdicts. All keys are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tickertone.llm import queries
from tickertone.llm.secret_scan import scan_secrets

RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *" \n:=\"'😀é",
    "token",
    "SeCrEt: ",
    "api_key=",
    "to\u212aen=",
    "AKIA",
    "01234567",
    "abcdef1",
    "XYZ",
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n % 700, "".join(rng.choices(FRAGMENTS, [1] * 12 + [3] * 4, k=30)))
        for n in range(800)
    ]
    rows += [
        *edge_case_rows(),
        *rows[:20],
        (None, rows[0][1]),
        (5, "0123456789abcdef 😀" * 5000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, *_ in rows:
        spans_csv = ",".join(reference_spans(text))
        digest = hashlib.sha256(spans_csv.encode()).hexdigest()
        expected.append((doc_id, *map(spans_csv.count, RULES), digest, spans_csv))
    assert all(sum(row[col_index] for row in expected) > 50 for col_index in (1, 2, 3))
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert_rows_equal(findings_df.select(findings_df.columns[:6]), expected)


def test_owner_count_distinguishes_examples_from_live_keys(spark):
    owners_by_text = {
        "token = k3J9xQ2mW7pL0aZ": ["ann"] * 5,
        "token = r8T1vB6nY4cH5dF": ["ann", "bo", None],
        "token = u2G7sE9iK3oM8wN": ["ann", "bo"],
        "token = zzzzyyyyzzzzyyyy": ["ann"],
        "token = your_k3J9xQ2mW7pL": ["ann"],
        "https://ann:Zq7-made-up-9X@host.invalid": ["ann"],
        "Bearer h4Jd8Lq0Wz2Xc6Vb1Nm5Tr9": ["ann", "bo", "cy"],
    }
    rows = [
        (10 * n + k, text, owner)
        for n, text in enumerate(owners_by_text)
        for k, owner in enumerate(owners_by_text[text])
    ]
    findings_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows + rows[1:2]))
    )
    verdicts_df = findings_df.filter("doc_id % 10 = 0").selectExpr(
        "doc_id", "inline(findings)"
    )
    assert_rows_equal(
        verdicts_df.drop("start", "end"),
        [
            (0, "assign", 1, 5, "live"),
            (10, "assign", 3, 3, "example"),
            (20, "assign", 2, 2, "shared"),
            (30, "assign", 1, 1, "weak"),
            (40, "assign", 1, 1, "weak"),
            (50, "url", 1, 1, "live"),
        ],
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_clean_rows_have_no_findings(spark, rows):
    assert_rows_equal(
        scan_secrets(documents(spark, rows)), [(row[0], []) for row in rows]
    )
