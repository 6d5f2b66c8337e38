"""Numeric SQL helpers for missing values, literals, safe division and deterministic random numbers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

INFINITY = "double('inf')"
DEFAULT_SEED = 42

_DECIMAL_PATTERN = (
    r"\A *[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *\z"
)
_BLANK_OR_NON_FINITE_PATTERN = r"(?i)\A *(?:[+-]?(?:nan|inf|infinity))? *\z"


def is_finite(value: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < {INFINITY}"


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null. Only these yield NaN when multiplied by 0.

    This form keeps generated code small, which matters for wide rows: the JVM does not JIT-compile very long methods.
    """
    return f"IF(isnan({value} * 0D), NULL, {value})"


def nulls_last(value: str) -> str:
    """Return SQL for an ascending sort key that orders nulls after all finite values."""
    return f"coalesce({value}, {INFINITY})"


def try_parse_number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite number in decimal notation, or yields null.

    A plain cast is too lenient: it also accepts hexadecimal and suffixes such as ``1.5f``.
    """
    parsed = f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN double({text}) END"
    return f"nullif(nullif({parsed}, {INFINITY}), -{INFINITY})"


def parse_number_strict(text: str, name: str) -> str:
    """Like ``try_parse_number``, but raise an error citing ``name`` unless text is numeric, blank, NaN or infinite."""
    parsed = f"""CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN double({text})
        WHEN {text} NOT RLIKE r'{_BLANK_OR_NON_FINITE_PATTERN}' THEN raise_error('Not a number in {name}: ' || {text}) END"""
    return f"nullif(nullif({parsed}, {INFINITY}), -{INFINITY})"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, defaulting to 0 on null input or division by zero."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def literal(number: float | None) -> str:
    """Format a Python number as an exact SQL literal: bigint for an int, otherwise double."""
    if number is None:
        return "double(NULL)"
    return (
        f"bigint('{number}')"
        if isinstance(number, int)
        else f"double('{float(number)!r}')"
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal as a single constant in the query plan, rather than one expression per element."""
    values_json = json.dumps(
        list(values), default=lambda timestamp: timestamp.isoformat()
    )
    return from_json(lit(values_json), f"array<{element_type}>", {"mode": "FAILFAST"})


def draw(row_id: str, seed: int, salt: str) -> str:
    """Return SQL for a pseudorandom bigint derived from the row ID, unaffected by storage order or task retries.

    The hash is one-to-one on a bigint, so distinct IDs never collide.
    Different salts produce independent values.
    """
    return f"xxhash64({seed}L, '{salt}', bigint({row_id}))"


def seeded_uniform(row_id: str, seed: int, salt: str) -> str:
    """Like ``draw``, but uniform on [0, 1)."""
    return f"(shiftrightunsigned({draw(row_id, seed, salt)}, 11) / {2**53}D)"
