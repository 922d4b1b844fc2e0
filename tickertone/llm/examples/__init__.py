"""Small hand-labelled datasets for teams without their own yet. All rows are synthetic.

Each line of ``urls.txt`` has a label followed by URLs. Each line of ``sentences.txt`` has one
sentence, with PII annotated like ``{phone|555-0143}``. Both include many hard negatives.
"""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.llm.pii.candidates import Span, passes_checksum

_EXAMPLES_DIR = Path(__file__).parent
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^}]*)\}")
_NON_LEADING_DIGIT_PATTERN = re.compile(r"(?<=[0-9])[0-9]")


def load_labelled_urls(
    spark: SparkSession, data_dir: Path = _EXAMPLES_DIR
) -> DataFrame:
    """Load the example URLs as ``url`` and ``blocked``.

    Gambling, adult, pharmacy, advertising, scam and piracy sites are labelled as blocked.
    """
    rows = [
        {"url": f"https://{url}", "blocked": label == "block"}
        for label, *urls in map(str.split, _read_data_lines(data_dir / "urls.txt"))
        for url in urls
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def load_annotated_sentences(spark: SparkSession, num_variants: int = 20) -> DataFrame:
    """Load ``text`` and ground-truth ``spans``, augmenting each sentence with randomized digits."""
    rng, rows = random.Random(0), []
    for text, spans in parse_annotated_sentences() * num_variants:
        text = _randomize_digits(text, rng)
        for kind, start, end in spans:
            while kind in ("card", "iban") and not passes_checksum(
                kind, text[start:end]
            ):
                text = (
                    text[:start] + _randomize_digits(text[start:end], rng) + text[end:]
                )
        rows.append({"text": text, "spans": [span._asdict() for span in spans]})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def parse_annotated_sentences(
    data_dir: Path = _EXAMPLES_DIR,
) -> list[tuple[str, list[Span]]]:
    """Return each sentence with its markup stripped, along with the annotated spans."""
    sentences = []
    for line in _read_data_lines(data_dir / "sentences.txt"):
        spans = []
        while match := _ANNOTATION_PATTERN.search(line):
            spans.append(Span(match[1], match.start(), match.start() + len(match[2])))
            line = line[: match.start()] + match[2] + line[match.end() :]
        sentences.append((line, spans))
    return sentences


def _randomize_digits(text: str, rng: random.Random) -> str:
    return _NON_LEADING_DIGIT_PATTERN.sub(lambda _: str(rng.randrange(10)), text)


def _read_data_lines(path: Path) -> list[str]:
    lines = path.read_text(encoding="utf-8").splitlines()
    return [line for line in lines if line and not line.startswith("#")]
