"""Date and time arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that the source systems use for a missing date.
PLACEHOLDER_TIMESTAMP = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"
PLACEHOLDER_DATES = (date(1900, 1, 1), date(2099, 12, 31))

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def date_of(column: str) -> Column:
    return F.expr(f"CAST({column} AS DATE)")


def to_epoch_days(value: str | date) -> Column:
    """Convert a date or a column's date part to epoch days, as a bigint so that adding an offset does not overflow."""
    date_expr = (
        f"DATE '{value.isoformat()}'"
        if isinstance(value, date)
        else f"CAST({value} AS DATE)"
    )
    return F.expr(f"CAST(unix_date({date_expr}) AS BIGINT)")


def start_of_day(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(f"({column} - {_EPOCH}) DIV {_MICROSECOND}")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return F.expr(f"{_EPOCH} + {micros} * {_MICROSECOND}")


def hours_between(start: str, end: str) -> Column:
    return F.expr(f"(({end} - {start}) DIV {_MICROSECOND}) / {MICROS_PER_HOUR}")


def period_start(column: str, minutes: int) -> Column:
    """Floor a timestamp to the start of its tumbling window of length ``minutes``."""
    remainder = F.pmod(to_epoch_micros(column), F.lit(minutes * MICROS_PER_MINUTE))
    return F.col(column) - remainder * F.expr(_MICROSECOND)


def null_if_placeholder(column: str) -> Column:
    """Replace the placeholder timestamp with null."""
    return F.expr(f"nullif({column}, {PLACEHOLDER_TIMESTAMP})")
