"""Strict parsing of JSON objects with Spark's built-in functions.

``from_json`` alone is too permissive for a feed: it ignores text after the first value, returns
partial results for truncated messages and round-trips unquoted numbers through a double.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The JSON tokens that can contain digits.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_VALUE_END = r"\s*+[,}\]]"
_UNQUOTED_FLOAT = rf"[:,\[]\s*+-?\d++[.eE][\d.eE+-]*+{_VALUE_END}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomized so that input messages cannot spoof the sentinel.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"
_COMPLEX_TYPES = (ArrayType, MapType, StructType)

# Parses a JSON object string into a struct of the given fields.
Parser = Callable[[Column, str], Column]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluated once however often it is referenced."""
    return transform(array(value), func)[0]


def _quote_numbers(text: Column) -> Column:
    """Quote all numeric literals if any is a float, to preserve their original text."""
    number_pattern = (
        rf'\G((?:[^"\d-]++|{STRING_TOKEN})*+)({NUMBER_TOKEN})(?={_VALUE_END})'
    )
    quoted = regexp_replace(text, number_pattern, '$1"$2"')
    return when(text.rlike(_UNQUOTED_FLOAT), quoted).otherwise(text)


def parse_exact(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``; null if malformed or on a schema mismatch.

    String and variant fields accept any JSON type. The text is wrapped in an array ending in a
    sentinel, which is the second element only if the text is exactly one JSON value.
    """
    wrapped = from_json(
        concat(
            lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
        ),
        f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL_KEY]
        is_valid = wrapper["error"].isNull() & get(items, 1)[_SENTINEL_KEY]
        return when(is_valid, get(items, 0).dropFields(_SENTINEL_KEY))

    return _evaluate_once(wrapped, unwrap)


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object. Never null."""
    return parse_exact(text, "unused string").isNotNull()


def parse_shape(text: Column, fields: str) -> Column:
    """Parse a well-formed JSON object into a struct of ``fields``; null for any other text.

    A field with a type mismatch becomes null without affecting the others. Only these rare
    messages fall back to the slower variant parser. That parser rejects duplicate keys, in which
    case the text is parsed one nesting level at a time.
    """
    schema = DataType.fromDDL(f"struct<{fields}>")
    from_variant = try_variant_get(try_parse_json(text), "$", f"struct<{fields}>")
    masked_text = regexp_replace(
        text, rf'({STRING_TOKEN}\s*+:)|(?=(")){STRING_TOKEN}', "$1$2$2"
    )
    fallback = coalesce(from_variant, _parse_by_level(text, masked_text, schema))
    return coalesce(parse_exact(text, fields), when(is_object(text), fallback))


def _parse_by_level(text: Column, masked_text: Column, schema: DataType) -> Column:
    """Parse each object and array separately, so a type mismatch nulls only that value.

    ``masked_text`` is ``text`` with its string values emptied. It distinguishes nested objects
    and arrays from strings that contain JSON.
    """
    if isinstance(schema, ArrayType) and isinstance(schema.elementType, _COMPLEX_TYPES):
        arrays = (from_json(column, "array<string>") for column in (text, masked_text))
        value = zip_with(
            *arrays, lambda a, b: _parse_by_level(a, b, schema.elementType)
        )
    elif isinstance(schema, StructType):
        nested_fields = [
            field for field in schema if isinstance(field.dataType, _COMPLEX_TYPES)
        ]
        flat_schema = StructType(
            [
                StructField(f.name, StringType()) if f in nested_fields else f
                for f in schema
            ]
        )

        def parse_nested_fields(pair: Column) -> Column:
            result = pair[0]
            for field in nested_fields:
                parsed = _parse_by_level(
                    pair[0][field.name], pair[1][field.name], field.dataType
                )
                result = result.withField(field.name, parsed)
            return result

        value = from_json(text, flat_schema)
        if nested_fields:
            value = _evaluate_once(
                array(value, from_json(masked_text, flat_schema)), parse_nested_fields
            )
    else:
        value = from_json(text, schema)
    return when(
        masked_text.rlike(r"^\s*\[" if isinstance(schema, ArrayType) else r"^\s*\{"),
        value,
    )


def parse_values(text: Column, fields: str) -> Column:
    """Parse like ``parse_shape``, preserving numeric literals at the cost of a regex scan."""
    return _evaluate_once(
        _quote_numbers(text), lambda quoted: parse_shape(quoted, fields)
    )


def get_string_field(text: Column, name: str) -> Column:
    """Return a top-level field of a well-formed object if it is a JSON string, otherwise null."""
    return _evaluate_once(
        parse_exact(text, f"{name} variant")[name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def get_object_array(text: Column, name: str, field_names: Sequence[str]) -> Column:
    """Return the objects in a top-level array as structs of ``field_names``, keeping JSON types.

    Non-object elements are skipped. Returns null if the text is malformed or has no such array.
    """
    element_type = (
        "struct<" + ", ".join(f"`{field}` variant" for field in field_names) + ">"
    )
    return array_compact(parse_shape(text, f"{name} array<{element_type}>")[name])
