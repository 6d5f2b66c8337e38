"""Text and array column expressions shared across operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Like ``text_or_empty``, but substitute replacement characters for invalid UTF-8 so Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract an array of all leftmost, non-overlapping regex matches, or the given capture group of each."""
    return regexp_extract_all(text, lit(pattern), lit(group))


def word_count(text: Column) -> Column:
    """Return the number of words as a long."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a plain column into a lambda, where it would be evaluated once per element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
