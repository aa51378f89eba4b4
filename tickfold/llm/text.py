"""Text sanitization, word splitting and whitespace handling shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_key(column: Column | str = "text") -> Column:
    """Return a content hash that distinguishes documents with the same ID."""
    return xxhash64(column)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split UTF-8 bytes like ``words``, for use inside a task."""
    return text.lower().split()
