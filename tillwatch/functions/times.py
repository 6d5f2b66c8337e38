"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def make_timestamped_name() -> str:
    """Generate a name from the current UTC time. Names sort chronologically."""
    return f"{utc_now():%Y%m%d_%H%M%S_%f}"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a Python datetime as a SQL literal."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"


def to_micros(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch microseconds."""
    return (
        f"bigint(CAST({timestamp} - {_EPOCH} AS decimal(18, 6)) * {MICROS_PER_SECOND})"
    )


def from_micros(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a timestamp, or null if out of range."""
    return f"try_add({_EPOCH}, {_MICROSECOND} * ({micros}))"


def floor_div(dividend: str, divisor: int) -> str:
    """Return SQL for integer division that rounds toward negative infinity."""
    return f"(({dividend}) - pmod({dividend}, {divisor}L)) DIV {divisor}L"


def window_start(timestamp: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds`` since the epoch."""
    return f"{timestamp} - {_MICROSECOND} * pmod({to_micros(timestamp)}, {seconds * MICROS_PER_SECOND}L)"


def window_end(timestamp: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp up to a multiple of ``seconds`` since the epoch."""
    return f"{timestamp} + {_MICROSECOND} * pmod(-{to_micros(timestamp)}, {seconds * MICROS_PER_SECOND}L)"
