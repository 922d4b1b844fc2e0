"""Parsing and validation of the feed's JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.sources.schemas import FEED_MESSAGE

_SENTINEL = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def payload_messages(payload: Column) -> Column:
    """Parse a payload's ``messages`` into an array of structs; null if the payload is invalid.

    A valid payload is exactly one complete JSON object with a ``messages`` array. If any element
    does not match the schema, the elements are parsed individually, so the malformed one keeps its
    position and does not affect the others.
    """
    parsed_per_element = F.zip_with(
        _parse_messages_array(payload, "string"),
        _parse_messages_array(payload, "variant"),
        _parse_message,
    )
    return F.coalesce(
        _parse_messages_array(payload, f"struct<{FEED_MESSAGE}>"), parsed_per_element
    )


def _parse_message(text: Column, value: Column) -> Column:
    """Parse an array element if it is a JSON object.

    The variant ``value`` is checked because ``text`` alone could also come from a quoted string.
    """
    return F.when(F.to_json(value).startswith("{"), F.from_json(text, FEED_MESSAGE))


def _parse_messages_array(payload: Column, element_type: str) -> Column:
    """Return ``messages`` if the payload is valid and all elements match ``element_type``."""
    # Spark stops parsing after the first JSON value, so wrap the payload in an array between two
    # sentinel objects. They hold the payload's hash, which the payload itself cannot contain.
    # Trailing content or truncation displaces at least one sentinel.
    payload_hash = F.xxhash64(payload).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL}":"'), payload_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    part_type = f"struct<{_SENTINEL}: string, messages: array<{element_type}>>"
    schema = f"parts array<{part_type}>, _corrupt_record string"

    def extract_messages_if_valid(envelope: Column) -> Column:
        leading, reply, trailing = (
            F.get(envelope["parts"], index) for index in range(3)
        )
        is_valid = (
            envelope["_corrupt_record"].isNull()
            & (F.size(envelope["parts"]) == 3)
            & (leading[_SENTINEL] == payload_hash)
            & (trailing[_SENTINEL] == leading[_SENTINEL])
        )
        return F.when(is_valid, reply["messages"])

    # Bind the envelope to a lambda argument so it is parsed once rather than per field access.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        extract_messages_if_valid,
    )[0]


def rejection_reason(payload: Column) -> Column:
    """Return the rejection reason for a payload already known to be invalid."""
    # An invalid payload with a parseable array must have trailing content after the object.
    has_array = F.get_json_object(payload, "$.messages").startswith("[")
    return (
        F.when(payload.isNull() | ~payload.rlike(r"\S"), "no_payload")
        .when(~payload.rlike(r"\A\s*\{"), "not_a_json_object")
        .when(F.json_object_keys(payload).isNull() | has_array, "broken_json")
        .otherwise("no_messages_array")
    )
