"""Strictly typed access to JSON stored as ``VARIANT``.

Spark's casts are lenient: the number 7 becomes the string "7", and "true" becomes a boolean. API
records must not be silently coerced, so a value of the wrong JSON type is read as null here.

These helpers take and return SQL expression strings, so they can be used both in a
``transform`` lambda and in ``selectExpr``.
"""

from collections.abc import Mapping

ROOT = "$[0]"


def parse(text: str) -> str:
    """Parse a JSON document. Read the result with :func:`at` and validate it with :func:`is_object_document`.

    Spark's parser ignores anything after the first value. Wrapping the document in an array with a trailing
    sentinel turns extra text into a parse error or a third element. Use within ``json_parsing_settings``.
    """
    return f"""try_parse_json(concat('[', {text}, ',"end"]'))"""


def is_object_document(text: str, parsed: str) -> str:
    """Check whether ``text``, parsed as ``parsed``, is exactly one complete JSON object. Never evaluates to null."""
    is_complete = f"try_variant_get({parsed}, '$[1]', 'string') = 'end' AND try_variant_get({parsed}, '$[2]') IS NULL"
    return rf"coalesce({is_complete} AND {text} RLIKE r'\A\s*\{{', false)"


def at(parsed: str, path: str, dtype: str = "variant") -> str:
    """Extract the value at a dotted path from the result of :func:`parse`, or null if the path is missing."""
    return f"try_variant_get({parsed}, '{ROOT}.{path}', '{dtype}')"


def is_truthy(value: str) -> str:
    """Check truthiness: JSON false, null, zero and empty values are false. A missing value gives SQL null."""
    return f"""to_json({value}) NOT IN ('false', 'null', '0', '0.0', '-0.0', '""', '[]', '{{}}')"""


def json_type(value: str) -> str:
    """Return the JSON type name: null, boolean, string, array, object or number."""
    names = "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'ARRAY', 'array', 'OBJECT', 'object')"
    return f"coalesce(try_element_at({names}, substring_index(schema_of_variant({value}), '<', 1)), 'number')"


def as_string(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def as_boolean(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def as_bigint(value: str) -> str:
    """Cast a JSON integer or a string of digits to bigint. Any other value, or an overflow, gives null."""
    dtype = f"schema_of_variant({value})"
    is_digit_string = (
        rf"{dtype} = 'STRING' AND CAST({value} AS STRING) RLIKE r'\A[0-9]+\z'"
    )
    return f"if({dtype} = 'BIGINT' OR {is_digit_string}, try_cast({value} AS BIGINT), NULL)"


def as_json(value: str) -> str:
    """Serialize a value to JSON, so that 7 and "7" stay distinct. JSON null becomes SQL null."""
    return f"if(is_variant_null({value}), NULL, to_json({value}))"


_TYPE_CONVERTERS = {
    "string": as_string,
    "boolean": as_boolean,
    "bigint": as_bigint,
    "json": as_json,
}


def to_camel_case(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def raw_struct_type(fields: Mapping[str, str]) -> str:
    """Return the struct type that extracts ``fields`` from a JSON object as untyped variants."""
    return (
        f"struct<{', '.join(f'{to_camel_case(column)}: variant' for column in fields)}>"
    )


def typed_fields(raw: str, fields: Mapping[str, str]) -> list[str]:
    """Convert the fields of a :func:`raw_struct_type` value to string, boolean, bigint or JSON string columns."""
    return [
        f"{_TYPE_CONVERTERS[dtype](f'{raw}.{to_camel_case(name)}')} AS {name}"
        for name, dtype in fields.items()
    ]


def parse_object_array(text: str, fields: Mapping[str, str]) -> str:
    """Parse a JSON string column into an array of :func:`raw_struct_type` values, or null if it is not an array."""
    return f"try_cast(parse_json({text}) AS ARRAY<{raw_struct_type(fields)}>)"
