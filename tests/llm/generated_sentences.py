"""Generate synthetic sentences with PII spans that a classifier should be able to learn."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    PII_TYPES,
    Span,
    passes_checksum,
)

# Placeholders: # is a digit, % a digit from 2 to 9, ~ a hexadecimal digit and * a word.
PII_FORMATS = {
    "email": (
        "* [at] * [dot] com",
        "*.*(at)*.org",
        "*[at]*[dot]net",
        "* @ *.com",
        "*é@*.org",
    ),
    "ip": (
        "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~",
        "2001:db8::~~~:~~~~",
        "fe80::~~~~:~~~~:~~~~",
    ),
    "card": (
        "37## ###### #####",
        "34#############",
        "4###.####.####.####",
        "5### #### #### ####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "%## ### ####",
        "0## #######",
        "0###/######",
        "0# ## ## ## ##",
        "+%# ### #######",
        "+1 (###) ###-####",
    ),
    "ssn": ("%##-##-####", "0##-##-####", "1##-##-####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "ES######################",
        "GB## BANK #### #### #### ##",
    ),
}
# These formats count as PII only when preceded by a matching context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "%##-####", "0##########"),
    "ssn": ("%########",),
}
# Dates, times, amounts, product codes, lists of numbers and the like.
NON_PII_FORMATS = (
    "20##-0#-1#",
    "20##-1#-2# 1#:##:##",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "(19##) %##-%##",
    "%# ### ###",
    "%.###.###.###",
    "%#.######",
    "#.##########",
    "978-#-###-#####-#",
    "#.#.####.####",
    "%#, ## ## # ### ##",
    "### ### ### ### ### ###",
    "#### #### ####",
    "#######",
    "########",
    "1#########",
    "1############",
    "################",
    "~~~~~#########~~~~~~~#######~~",
    "~~~~~~~~-####-####-####-~~~~~~~~~~~~",
    "*-########",
    "XK##############",
    "# @ #.##",
    "* @ ##.#",
)

_PLACEHOLDER = re.compile(r"[#%~*]")
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": "0123456789abcdef",
}


def generate_annotated_sentences(
    spark: SparkSession, size: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans``, with one PII value or hard negative per row."""
    rng = random.Random(seed)
    texts, spans = zip(*(_generate_sentence(rng) for _ in range(size)))
    spans = [[span._asdict() for span in sentence_spans] for sentence_spans in spans]
    return spark.createDataFrame(pa.table({"text": texts, "spans": spans}))


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    category_draw = rng.random()
    if category_draw < 0.4:
        label = rng.choice([*PII_TYPES, "phone", "phone"])
        template = rng.choice(PII_FORMATS[label])
        has_keyword = rng.random() < 0.5
    elif category_draw < 0.6:
        label = rng.choice(list(AMBIGUOUS_FORMATS))
        template = rng.choice(AMBIGUOUS_FORMATS[label])
        has_keyword = True
        if rng.random() < 0.5:
            label = "harmless"
            has_keyword = rng.random() < 0.5
    else:
        label = "harmless"
        template = rng.choice(NON_PII_FORMATS)
        has_keyword = rng.random() < 0.4
    value = _fill_placeholders(template, rng)
    while label in ("card", "iban") and not passes_checksum(label, value):
        value = _fill_placeholders(value[:-2] + "##", rng)
    context = (
        rng.choice(CONTEXT_KEYWORDS[label].split()) + rng.choice((" ", ": ", " * "))
        if has_keyword
        else ""
    )
    prefix = _fill_placeholders("* " * rng.randint(0, 4) + context, rng)
    suffix = _fill_placeholders(
        rng.choice(("", ".", ", * *", " * *.", "!\n*", " #% *")), rng
    )
    span = Span(label, len(prefix), len(prefix + value))
    return prefix + value + suffix, [span] if label in PII_TYPES else []


def _fill_placeholders(template: str, rng: random.Random) -> str:
    def replace_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_PLACEHOLDER_CHARS[placeholder[0]])

    return _PLACEHOLDER.sub(replace_placeholder, template)
