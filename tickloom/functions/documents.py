"""Strict parsing of JSON response bodies.

Bodies are parsed with Spark's variant type rather than ``from_json``. Variants preserve decimal
precision, distinguish ``5`` from ``"5"`` and ``5.0``, and null out only the offending array
element on a type mismatch.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tickloom.functions.binding import bind_once

# Numbers that the variant parser reads as doubles: any with an exponent, and very long ones.
_INEXACT_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d{28,}+)"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects and keep the last value, as most JSON parsers do.

    Spark otherwise rejects the whole document, and exposes this option only as a session setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_inexact_numbers(text: Column, field_suffix: str) -> Column:
    """Quote numbers that would lose precision, in fields whose names end with ``field_suffix``."""
    pattern = rf'{field_suffix}"[ \t\r\n]*+:[ \t\r\n]*+({_INEXACT_NUMBER_PATTERN})'
    return regexp_replace(text, pattern, f'{field_suffix}":"$1"')


def parse_json_object(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as the struct ``schema``; null unless it is exactly one valid JSON object.

    Field names are case-sensitive, unknown fields are ignored, and incompatible fields are null.
    Spark's parser stops after the first value and would accept trailing content. To detect this,
    the text is wrapped in an array followed by its own checksum: the checksum is the second
    element only if nothing follows the value.
    """

    def parse(text: Column) -> Column:
        checksum = xxhash64(text).cast("string")
        wrapped_json = concat(lit("["), text, lit(',"'), checksum, lit('"]'))
        return bind_once(
            try_parse_json(wrapped_json),
            lambda parsed: when(
                try_variant_get(parsed, "$[1]", "string") == checksum,
                try_variant_get(parsed, "$[0]", schema.simpleString()),
            ),
        )

    return bind_once(text, parse)


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant as a long if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
