"""Text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

# URLs, $cashtags and @mentions are identifiers, not words, so they are removed before tokenizing.
URL_OR_TAG_PATTERN = r"https?://\S+|[$@][\w.-]+"
# A $cashtag cannot follow a letter or digit, and allows dots and dashes only inside the symbol.
CASHTAG_PATTERN = r"(?<![A-Za-z0-9])\$([A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+)"
# Matches a word, including internal apostrophes, or a single symbol such as an emoji.
WORD_PATTERN = r"\p{L}++(?:['’]\p{L}++)*+|\p{So}"


def strip(text: Column) -> Column:
    """Strip surrounding whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def words(body: Column) -> Column:
    """Tokenize a message body into lowercase words and emoji, in order; empty for a null body."""
    cleaned = F.regexp_replace(
        F.lower(F.coalesce(body, F.lit(""))), URL_OR_TAG_PATTERN, " "
    )
    return F.regexp_extract_all(cleaned, F.lit(WORD_PATTERN), 0)


def cashtags(body: Column) -> Column:
    """Extract the distinct, lowercased cashtag symbols from a message body."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(body, F.lit(CASHTAG_PATTERN)), F.lower)
    )
