"""Candidate PII span detection and feature extraction for the span classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")
CONTEXT_CHARACTERS = 32

# Context keywords for each PII type in English, German, French and Spanish, plus keywords that
# indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo",
    "ip": "ip host client server login address adresse dirección",
    "card": "card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone tel call ring dial reach text mobile cell fax telefon handy anrufen "
    "téléphone appelez teléfono móvil llame",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "harmless": "version build release section order invoice serial isbn sku part id total "
    "timestamp date ticket tracking rechnung bestellung facture commande factura pedido",
}


class Span(NamedTuple):
    """A typed text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_ALPHANUMERIC_GROUP = re.compile(r"[^\W_]+")
_PREFILTER = re.compile(r"[0-9@\[(]")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?:@|\[at\]|\(at\)) ?[\w-]+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?| dot )[\w-]+)+",
    re.IGNORECASE,
)
_OBFUSCATED_LOCAL_PART = regex.compile(r"(?r)[\w.%+-]+ ?")

_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")
_NUMBER_RUN = re.compile(r"[0-9]+(?:[ ()./-]{1,2}[0-9]+)*")
_DIGIT_COUNTS_BY_TYPE = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_MAX_GROUPS = 6


def find_strict_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    These spans bypass the classifier. Each type uses leftmost, non-overlapping matching, and
    matches that fail validation are dropped.
    """
    if not _PREFILTER.search(text):
        return []
    return [
        *_find_email_spans(text, _LOCAL_PART, _DOMAIN),
        *(
            Span(kind, *match.span())
            for kind, pattern in _STRICT_PATTERNS.items()
            for match in pattern.finditer(text)
            if _is_valid_strict_match(kind, match[0])
        ),
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and many are false positives."""
    if not _PREFILTER.search(text):
        return
    yield from _find_email_spans(text, _OBFUSCATED_LOCAL_PART, _OBFUSCATED_DOMAIN)
    for kind, pattern in (("ip", _IPV6), ("iban", _IBAN)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _NUMBER.finditer(text, *run.span())]
        for index, (start, _) in enumerate(groups):
            start -= text[start - 1 : start] in ("+", "(")
            digit_count = 0
            for group_start, end in groups[index : index + _MAX_GROUPS]:
                digit_count += end - group_start
                for kind, valid_counts in _DIGIT_COUNTS_BY_TYPE.items():
                    if digit_count in valid_counts:
                        yield Span(kind, start, end)


def features(text: str, span: Span) -> list[int]:
    """Extract small integer features describing a span's format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARACTERS]
    digits = _extract_digits(value)
    group_sizes = list(map(len, _ALPHANUMERIC_GROUP.findall(value))) or [0]
    words_before = _WORD.findall(before.lower())[-3:]
    type_keywords = _CONTEXT_KEYWORD_SETS[PII_TYPES.index(span.kind)]
    return [
        *(span.kind == kind for kind in PII_TYPES),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 0),
        len(group_sizes),
        group_sizes[0],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        *(value.count(symbol) for symbol in (" ", "-", ".", "/", ":", "::", "+", "(")),
        value.count("(") == value.count(")"),
        passes_checksum(span.kind, value),
        _score_boundary_attachment(before[::-1]),
        _score_boundary_attachment(after),
        *(
            not keywords.isdisjoint(words_before)
            for keywords in (type_keywords, *_CONTEXT_KEYWORD_SETS)
        ),
        not type_keywords.isdisjoint(_WORD.findall(after.lower())[:2]),
    ]


def passes_checksum(kind: str, value: str) -> bool:
    """Validate a card's Luhn checksum or an IBAN's mod-97 checksum. Other types return False."""
    if kind == "card":
        digits = list(map(int, reversed(_extract_digits(value))))
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (sum(digits[::2]) + sum(doubled)) % 10 == 0
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    return False


def _is_valid_strict_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(_extract_digits(value)) <= 19 and passes_checksum(kind, value)
    return 8 <= len(_extract_digits(value)) <= 15


def _find_email_spans(
    text: str, local_part: regex.Pattern, domain: re.Pattern
) -> Iterator[Span]:
    """Find emails in linear time by matching each domain, then its local part in reverse."""
    last_end = 0
    for domain_match in domain.finditer(text):
        if local_match := local_part.match(text, last_end, domain_match.start()):
            last_end = domain_match.end()
            yield Span("email", local_match.start(), last_end)


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _score_boundary_attachment(context: str) -> int:
    """Score a span's attachment to adjacent text, from 0 (standalone) to 3 (inside a word).

    ``context`` is the text on one side of the span, with the nearest character first.
    """
    if context[:1].isalnum():
        return 3
    if context[:3].lstrip(" ()./:-")[:1].isdigit():
        return 1 if context[0] == " " else 2
    return 0
