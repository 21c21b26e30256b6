"""Column expressions for cleaning and measuring document text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
)

# Matches a run of ASCII whitespace (U+0009 to U+000D, U+0020) other than a single space. Single
# spaces are nearly all the whitespace in prose and need no replacing, so skipping them is faster.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?<! (?!\s))\s*"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_UTF8_BYTES = 4


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Unicode spaces are preserved."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def clean_text(text: Column | str) -> Column:
    """Trim edge spaces, then collapse white space, so an edge tab or newline becomes a space."""
    return collapse_whitespace(trim(text))


def char_length(text: Column | str) -> Column:
    """Return the length in code points."""
    return length(text).cast("bigint")


def is_longer_than(text: Column | str, code_points: int) -> Column:
    """Check ``length(text) > code_points``, short-circuiting when the byte length is large enough."""
    exceeds_byte_bound = octet_length(text) > _MAX_UTF8_BYTES * code_points
    return exceeds_byte_bound | (length(text) > code_points)


def is_longer_once_cleaned(text: Column | str, code_points: int) -> Column:
    """Check ``length(clean_text(text)) > code_points`` exactly, without building the cleaned text.

    Each whitespace run counts as one character, and matching stops once the threshold is exceeded.
    """
    return trim(text).rlike(rf"\A(?:\S|\s++){{{max(code_points + 1, 0)}}}+")


def approx_tokens(text: Column | str) -> Column:
    """Count space-separated tokens, including empty ones, without splitting the text."""
    space_count = octet_length(text) - octet_length(replace(text, lit(" "), lit("")))
    return space_count.cast("bigint") + 1


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def fingerprint(*values: Column | str) -> Column:
    """Hash the values with SHA-256, so comparing full texts shuffles only 32 bytes per row.

    Each value is length-prefixed to distinguish nulls from empty strings and to keep the
    boundaries between values unambiguous.
    """
    parts = []
    for value in values:
        text = (col(value) if isinstance(value, str) else value).cast("string")
        parts += [coalesce(octet_length(text), lit(-1)).cast("string"), text]
    return unhex(sha2(concat_ws(":", *parts), 256))
