"""A byte-level BPE tokenizer that caches encodings per pre-token.

BPE never merges across the boundaries of pre-tokens (words, numbers, runs of punctuation or
whitespace), so a text's token ids are the concatenation of its pre-tokens' ids. Most pre-tokens
recur, which makes caching effective.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
MAX_FILE_BYTES = 64 << 20
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_LENGTH = 64

# Latin, Greek and Cyrillic letters and common punctuation, whose character classes are stable
# across Unicode versions. Text with any other character falls back to the library's pre-tokenizer.
_STABLE_UNICODE_RANGES = (
    (0x0000, 0x024F),
    (0x03A3, 0x03CE),
    (0x0400, 0x045F),
    (0x2000, 0x2044),
)
_WINDOW_CHARACTERS = 1 << 16
_WINDOW_BOUNDARY_PATTERN = re.compile(r"(?<=[^\W_])[ \n]")


def get_default_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def share(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Validate and broadcast a local tokenizer file, so executors do not need their own copy."""
    path = path or get_default_path()
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text as it is."
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=2)
def load(definition: str) -> CachingTokenizer:
    """Load a tokenizer once per process, so its cache is reused across batches and tasks."""
    return CachingTokenizer(Tokenizer.from_str(definition))


class CachingTokenizer:
    """Produces the same token ids as the wrapped tokenizer with ``add_special_tokens=False``.

    Special token strings in the text are encoded as those tokens, matching the library default.
    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(
        self, tokenizer: Tokenizer, cache_entries: int = MAX_CACHE_ENTRIES
    ) -> None:
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._unsettled, self._pre_token = _compile_split_patterns()
        self._byte_alphabet = _byte_alphabet()
        self.encode_pre_token = _EncodingCache(self._merge, cache_entries).__getitem__

    def encode(self, text: str) -> bytes:
        return b"".join(
            b"".join(map(self.encode_pre_token, chunk))
            for chunk in self.pre_tokens(text)
        )

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Yield the pre-tokens of a text in chunks to limit memory use on long texts."""
        for part in self._added.split(text):
            if part in self._added_ids:
                yield [part]
            else:
                yield from map(self._split, _split_into_windows(part))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._unsettled.search(text):
            return self._pre_token.findall(text)
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _merge(self, pre_token: str) -> bytes:
        if pre_token in self._added_ids:
            return struct.pack("<I", self._added_ids[pre_token])
        symbols = pre_token.encode().decode("latin-1").translate(self._byte_alphabet)
        ids = [token.id for token in self._model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)


class _EncodingCache(dict):
    """Cache of encodings for short pre-tokens, cleared when it reaches capacity."""

    def __init__(self, encode: Callable[[str], bytes], capacity: int) -> None:
        self._encode, self._capacity = encode, capacity

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._encode(pre_token)
        if len(pre_token) <= MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[pre_token] = ids
        return ids


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not model.get("dropout")
        and not any(
            token[option]
            for token in definition["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


def _split_into_windows(text: str) -> Iterator[str]:
    """Split text into windows at word-to-whitespace boundaries, which no pre-token spans."""
    start = 0
    while boundary := _WINDOW_BOUNDARY_PATTERN.search(text, start + _WINDOW_CHARACTERS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _compile_split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the two regexes used for pre-tokenization.

    The first detects characters outside the stable Unicode ranges. The second implements the
    byte-level split rule for text without such characters.
    """
    stable_chars = [
        chr(code)
        for first, last in _STABLE_UNICODE_RANGES
        for code in range(first, last + 1)
    ]
    letters, numbers, space = (
        "".join(
            char for char in stable_chars if unicodedata.category(char)[0] == category
        )
        for category in "LNZ"
    )
    space += r"\t-\r\x85"
    split_pattern = (
        f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{space}{letters}{numbers}]+| ?[{numbers}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]"), re.compile(
        split_pattern
    )


def _byte_alphabet() -> list[int]:
    """Map each byte to a code point: its own if visible, otherwise the next unused from U+0100."""
    replacements = iter(range(256, 512))
    return [
        byte if byte != 32 and chr(byte).isprintable() else next(replacements)
        for byte in range(256)
    ]
