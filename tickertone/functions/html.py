"""Extract the stream ID and watcher count from a symbol page's HTML.

Both patterns scan the page token by token, so markup inside comments, scripts and attribute
values is never matched as an element. Possessive quantifiers avoid backtracking and deep
recursion on long pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML attribute holding the stream ID, and CSS class of the link holding the watcher count.
STREAM_ID_ATTRIBUTE = "data-id"
WATCHERS_LINK_CLASS = "watchers-top"

_ATTRIBUTE_SEPARATOR = r"[\s/]*+"
_EQUALS = r"\s*+=\s*+"
_VALUE = r"""(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"{_ATTRIBUTE_SEPARATOR}[^\s/>][^\s/>=]*+(?:{_EQUALS}{_VALUE})?+"
_TAG_START = r"<[a-z][^\s/>]*+"
_TAG_REST = rf"(?:{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}(?:>|\z)"
_COMMENT = r"<!--.*?(?:-->|\z)"
_RAW_TEXT = "|".join(rf"<{tag}[\s>].*?(?:</{tag}|\z)" for tag in ("script", "style"))
_TOKEN = rf"(?>[^<]++|{_COMMENT}|{_RAW_TEXT}|{_TAG_START}{_TAG_REST}|<)"


def _attributes_through_pattern(attribute: str) -> str:
    """Build a regex matching a tag's attributes up to and including the given attribute name."""
    name_pattern = rf"{_ATTRIBUTE_SEPARATOR}{attribute}(?=[\s/=>])"
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _first_element_pattern(element: str) -> str:
    """Build a regex matching a page through the first ``element`` match that starts a token."""
    return rf"(?is)\A(?:(?!{element}){_TOKEN})*+{element}"


def _value_with_word_pattern(word: str) -> str:
    """Build a regex matching an attribute value with ``word`` as a whole, case-sensitive word."""
    quoted = "|".join(rf"{q}(?:[^{q}]*\s)?(?-i:{word})[\s{q}]" for q in "\"'")
    return rf"(?={quoted}|(?-i:{word})[\s>]){_VALUE}"


_STREAM_ID = (
    _first_element_pattern(
        _TAG_START + _attributes_through_pattern(STREAM_ID_ATTRIBUTE)
    )
    + _EQUALS
    + r"""["']?+((?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|(?<!["'])[^\s>]*+)"""
)
_WATCHERS_LINK = rf"<a(?=\s){_attributes_through_pattern('class')}{_EQUALS}{_value_with_word_pattern(WATCHERS_LINK_CLASS)}"
_TEXT_LINE = r"(?:[^<\n]|<(?![a-z/!?]))*+"
_WATCHERS_LINE = (
    rf"{_first_element_pattern(_WATCHERS_LINK)}{_TAG_REST}{_TEXT_LINE}\n({_TEXT_LINE})"
)


def stream_id(html: Column) -> Column:
    """Extract the stream ID from the first element that has one; null if missing or empty."""
    return F.nullif(F.regexp_extract(html, _STREAM_ID, 1), F.lit(""))


def watcher_count(html: Column) -> Column:
    """Extract the integer on the second line of the first watchers link; null if there is none."""
    line = F.replace(F.regexp_extract(html, _WATCHERS_LINE, 1), F.lit(","))
    return F.regexp_extract(line, r"(?U)\A\s*+([0-9]++)\s*+\z", 1).try_cast("long")
