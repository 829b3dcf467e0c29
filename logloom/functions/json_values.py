"""Strict JSON parsing and typed field access.

Spark's parsers ignore anything after the first value and coerce values to the requested type. Logs and model
responses need stricter handling: text is valid only if it is exactly one JSON value, and a field only if it has
the expected JSON type.

The text is therefore wrapped in an array next to a sentinel, its own hash. The sentinel is parsed at the
expected index only if the text was one complete value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_wrapped_object(text: Column, keys: Iterable[str] | None = None) -> Column:
    """Parse a JSON object between sentinels. Store the result in its own column and pass that to ``unwrap_object``."""
    if keys is None:
        element_type = MapType(StringType(), VariantType())
    else:
        element_type = StructType(
            [StructField(key, VariantType()) for key in dict.fromkeys(["_seal", *keys])]
        )
    schema = StructType(
        [
            StructField("items", ArrayType(element_type)),
            StructField("broken", StringType()),
        ]
    )
    sentinel = F.concat(F.lit('{"_seal":'), F.hash(text).cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.when(
        text.rlike(r"^\s*+\{"), F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )


def unwrap_object(parsed: Column, text: Column) -> Column:
    """Return a struct of variants (a map if no keys were given), or null unless ``text`` is exactly one JSON object."""
    items = parsed["items"]
    start_valid, end_valid = (
        F.get(items, index)["_seal"].try_cast("int") == F.hash(text) for index in (0, 2)
    )
    return F.when(parsed["broken"].isNull() & start_valid & end_valid, F.get(items, 1))


def parse_wrapped_value(text: Column) -> Column:
    """Parse any JSON value with a trailing sentinel. Pass the resulting column to ``unwrap_value``."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.hash(text).cast("string"), F.lit("]"))
    )


def unwrap_value(parsed: Column, text: Column) -> Column:
    """Return the value as a variant, or null unless ``text`` is exactly one JSON value."""
    return F.when(
        F.try_variant_get(parsed, "$[1]", "int") == F.hash(text),
        get_field(parsed, "[0]"),
    )


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a key or path, such as ``usage.input_tokens``, or null if it is missing."""
    return F.try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_names = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    return F.create_map(
        *(F.lit(text) for entry in type_names.items() for text in entry)
    )[type_prefix]


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def as_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for anything else, including ``1.0`` and ``"1"``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    return F.when(json_type(value) == "number", value.try_cast("double"))


def as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_texts(value: Column) -> Column:
    """Return the string elements of an array, preserving order."""
    return F.array_compact(F.transform(as_array(value), as_text))


def may_contain_key(text: Column, key: str) -> Column:
    """Check whether ``text`` may contain ``key``, literal or escaped. No false negatives; far cheaper than parsing."""
    return text.contains(f'"{key}"') | text.contains("\\u")
