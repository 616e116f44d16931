"""Parse manually entered numbers and compute ratios whose denominator may be zero.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = r"' \t\n\u000B\u000C\r'"
_DECIMAL = r"r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_PLAIN_DECIMAL = r"r'\A-?[0-9]++\.?[0-9]*+\z'"
_SMALL_INTEGER = r"r'\A[+-]?[0-9]{1,9}\z'"
_INFINITY = r"r'(?i)\A[+-]?inf(?:inity)?\z'"


def parse_amount(text: str) -> Column:
    """Parse text as ``decimal(18,2)``, rounding half away from zero. Non-numeric text or an overflow gives null.

    The magnitude is checked first because the decimal cast would hang on values such as 1e-999999999.
    """
    trimmed = _trim_sql(text)
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    return F.expr(
        f"""CASE WHEN {text} RLIKE {_PLAIN_DECIMAL} THEN try_cast({text} AS DECIMAL(18, 2))
                 WHEN NOT {trimmed} RLIKE {_DECIMAL} THEN NULL
                 WHEN {magnitude} < 1E-3 THEN 0.00BD
                 WHEN {magnitude} < 1E17 THEN try_cast({trimmed} AS DECIMAL(18, 2)) END"""
    )


def cell_parse_status(cell: str) -> Column:
    """Return the status of parsing a cell as a 32-bit integer: ok, blank, text, fraction or out_of_range."""
    return F.expr(_parse_status_sql(cell))


def parse_int_cell(cell: str) -> Column:
    """Parse a cell as an integer, or null if its parse status is not "ok". ``1e3`` and ``5.0`` count as integers."""
    return F.expr(_parse_int_sql(cell))


def parse_int_cells(cells: str) -> Column:
    """Apply :func:`parse_int_cell` to each cell in an array."""
    return F.expr(f"transform({cells}, cell -> {_parse_int_sql('cell')})")


def count_invalid_numbers(cells: str) -> Column:
    """Count the cells in an array that are numeric but not representable as a 32-bit integer."""
    return F.expr(
        f"array_size(filter({cells}, cell -> {_parse_status_sql('cell')} IN ('fraction', 'out_of_range')))"
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Compute ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.expr(f"try_divide(100 * {numerator}, {denominator})")


def _trim_sql(text: str) -> str:
    return f"btrim({text}, {_ASCII_SPACE})"


def _parse_status_sql(cell: str) -> str:
    trimmed = _trim_sql(cell)
    return f"""CASE WHEN {cell} IS NULL THEN 'blank'
                    WHEN {cell} RLIKE {_SMALL_INTEGER} THEN 'ok'
                    WHEN {trimmed} = '' THEN 'blank'
                    WHEN {trimmed} RLIKE {_INFINITY} THEN 'out_of_range'
                    WHEN NOT {trimmed} RLIKE {_DECIMAL} THEN 'text'
                    WHEN NOT {_is_whole(trimmed)} THEN 'fraction'
                    WHEN {_as_int(trimmed)} IS NULL THEN 'out_of_range'
                    ELSE 'ok' END"""


def _parse_int_sql(cell: str) -> str:
    return f"if({_parse_status_sql(cell)} = 'ok', {_as_int(_trim_sql(cell))}, NULL)"


def _as_int(number: str) -> str:
    return f"try_cast(try_cast({number} AS DOUBLE) AS INT)"


def _is_whole(number: str) -> str:
    """Decided on the digits, because a double would take 1.00000000000000000001 for 1."""
    digits = f"replace(regexp_extract({number}, '[0-9.]+', 0), '.')"
    significant = f"trim(TRAILING '0' FROM {digits})"
    decimals = f"length(regexp_extract({number}, '[.]([0-9]*)', 1))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)', 1) AS DOUBLE), 0)"
    )
    return f"({significant} = '' OR {exponent} + length({digits}) - length({significant}) >= {decimals})"
