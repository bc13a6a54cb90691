"""SQL expressions for URL parsing, topic matching and compact keys that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Sequence

from upliftspark.config import Topic
from upliftspark.functions.sql import literal, is_in

# The host and first path segment only match when followed by a slash.
HOST_PATTERN = r"https?://([^/]+)/"
CATEGORY_PATTERN = r"https?://[^/]+/([^/]+)/"

DIGEST_BYTES = 32


def url_host(url: str) -> str:
    """Extract the host verbatim, including any port or ``www.``; null if there is no match."""
    return f"nullif(regexp_extract({url}, {literal(HOST_PATTERN)}, 1), '')"


def url_category(url: str) -> str:
    """Extract the first path segment; null if there is no match."""
    return f"nullif(regexp_extract({url}, {literal(CATEGORY_PATTERN)}, 1), '')"


def to_search_bytes(text: str) -> str:
    """Lowercase text and cast it to UTF-8 bytes, which Spark searches about 20% faster."""
    return f"BINARY(lower({text}))"


def matches_topic(topic: Topic, category: str, text_columns: Sequence[str]) -> str:
    """Match ``topic`` by category, or by keyword in columns prepared with ``to_search_bytes``."""
    keyword_matches = (
        f"contains({column}, BINARY({literal(keyword.lower())}))"
        for column in text_columns
        for keyword in topic.keywords
    )
    return " OR ".join([is_in(category, topic.categories), *keyword_matches])


def text_key(text_columns: Sequence[str]) -> str:
    """Build a null-safe composite key of at most 32 bytes from ``text_columns``.

    Each value is length-prefixed to keep field boundaries unambiguous. Short keys are used as is,
    and longer ones are replaced by their SHA-256 digest.
    """
    parts = (
        f"coalesce(concat(octet_length({col}), ':', {col}), '-')"
        for col in text_columns
    )
    raw_key = f"CAST(concat({', '.join(parts)}) AS BINARY)"
    return f"IF(length({raw_key}) < {DIGEST_BYTES}, {raw_key}, unhex(sha2({raw_key}, 256)))"
