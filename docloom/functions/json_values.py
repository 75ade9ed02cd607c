"""Strict JSON parsing into variants, with variant casts and type checks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

OBJECT_TYPE = "map<string,variant>"
LIST_TYPE = "array<variant>"

NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

_STRING_OR_LONG_INTEGER = (
    r'"((?:[^"\\]++|\\.)*+)"|(?<![\w.+-])(-?[1-9][0-9]{38,}+)(?=\s*+[,\]}])'
)


def parse_object(json_str: Column) -> Column:
    """Parse ``json_str`` into a map of variants. Return null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its own hash as a sentinel, which is parsed as the second element only if there is no trailing content.
    """
    sentinel = xxhash64(json_str).cast("string")
    wrapped = try_parse_json(concat(lit("["), json_str, lit(","), sentinel, lit("]")))
    validated = transform(
        array(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", OBJECT_TYPE),
        ),
    )
    return get(validated, 0)


def quote_long_integers(json_str: Column) -> Column:
    """Quote integers longer than 38 digits, which would otherwise lose precision in a variant."""
    quoted = regexp_replace(json_str, _STRING_OR_LONG_INTEGER, '"$1$2"')
    return when(json_str.rlike("[0-9]{39}"), quoted).otherwise(json_str)


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for any other type."""
    return value.try_cast(OBJECT_TYPE)


def as_list(value: Column) -> Column:
    """Cast a variant to an array, wrapping non-array values in a single-element array. Null stays null."""
    return coalesce(value.try_cast(LIST_TYPE), when(~is_absent(value), array(value)))


def as_text(value: Column) -> Column:
    """Cast a variant to a string, serializing non-string values as JSON. Null stays null."""
    return value.try_cast("string")


def as_string_or_null(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def is_absent(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def is_container(value: Column) -> Column:
    return as_object(value).isNotNull() | value.try_cast(LIST_TYPE).isNotNull()


def get_unknown_keys(json_object: Column, known_keys: Iterable[str]) -> Column:
    """Return the keys of ``json_object`` that are not in ``known_keys``."""
    return array_except(map_keys(json_object), lit(list(known_keys)))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON with explicit nulls, so they clear existing values downstream."""
    return to_json(value, {"ignoreNullFields": "false"})
