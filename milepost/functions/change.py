"""Three change detection strategies.

Each reduces the compared columns to a single value, the row's *state*; two rows differ if their states differ.

* :func:`lenient_state` replaces null with a per-type default, so null to '' is not a change.
* :func:`strict_state` uses null-safe equality: null equals only null.
* :func:`row_fingerprint` is a short hash that can be stored with the row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.dates import PLACEHOLDER_TIMESTAMP

# Default substituted for null, by column type.
NULL_DEFAULTS = {
    "string": "''",
    "int": "-1",
    "bigint": "-1",
    "timestamp_ntz": PLACEHOLDER_TIMESTAMP,
    "boolean": "false",
}


def lenient_state(kinds: Mapping[str, str], within: str | None = None) -> Column:
    """Build a struct of the columns in ``kinds`` (name to data type), replacing nulls using ``NULL_DEFAULTS``.

    If ``within`` is set, the names refer to fields of that struct column.
    """
    prefix = f"{within}." if within else ""
    values = ", ".join(
        f"{_coalesce_to_default(prefix + name, dtype)} AS {name}"
        for name, dtype in kinds.items()
    )
    return F.expr(f"struct({values})")


def strict_state(kinds: Mapping[str, str], within: str | None = None) -> Column:
    prefix = f"{within}." if within else ""
    return F.struct(*(prefix + name for name in kinds))


def row_fingerprint(columns: Sequence[str], mark_nulls: bool = False) -> Column:
    """Return the MD5 hash of the non-null values joined by ``||``.

    Moving a value to an adjacent null column does not change the hash. With ``mark_nulls``, nulls are encoded and
    values are length-prefixed, so neither a null nor a ``||`` inside a value can hide a change.
    """
    exprs = [f"CAST({column} AS STRING)" for column in columns]
    if mark_nulls:
        exprs = [
            f"coalesce(concat(length({expr}), ':', {expr}), 'null')" for expr in exprs
        ]
    return F.expr(f"md5(concat_ws('||', {', '.join(exprs)}))")


def row_set_checksum(*keys: str, where: str = "true") -> Column:
    """Aggregate ``keys`` into an order-independent checksum, to detect changes to a set of rows between runs."""
    key_hash = f"if({where}, CAST(xxhash64({', '.join(keys)}) AS DECIMAL(28, 0)), NULL)"
    return F.expr(f"concat_ws(':', count({key_hash}), sum({key_hash}))")


def _coalesce_to_default(column: str, dtype: str) -> str:
    return (
        f"coalesce({column}, {NULL_DEFAULTS[dtype]})"
        if dtype in NULL_DEFAULTS
        else column
    )
