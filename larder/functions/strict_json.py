"""Strict JSON parsing without type coercion.

``from_json`` coerces the number 7 to the string "7" and ignores content after the first value.
Request validation must reject both, so these functions use Spark's variant type.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from larder.schemas import BOOLEAN, DOUBLE, LONG, STRING
from larder.session import with_settings

# Regex of the schema_of_variant type names accepted for each column type.
_JSON_TYPES = {
    STRING: "STRING",
    BOOLEAN: "BOOLEAN",
    LONG: "BIGINT",
    DOUBLE: r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
}
# Prevents one thread from restoring the session config while another still depends on it.
_SETTING_LOCK = threading.RLock()


@contextmanager
def last_member_wins(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate JSON keys, keeping the last value instead of rejecting the object.

    Spark only exposes this as a session config, so build and start the query inside this context.
    """
    with _SETTING_LOCK, with_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        yield


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map. Return null unless it is exactly one well-formed JSON object."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # with its own digest as a sentinel, since the text cannot contain that digest.
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    fully_parsed = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "string") == digest
    )
    return try_variant_get(get(fully_parsed, 0), "$[0]", "map<string,variant>")


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map. Return null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_scalar(value: Column, dtype: DataType) -> Column:
    """Extract a JSON scalar of type ``dtype``. Return null on a type mismatch."""
    type_matches = schema_of_variant(value).rlike(f"^({_JSON_TYPES[dtype]})$")
    return when(type_matches, try_variant_get(value, "$", dtype.simpleString()))


def as_array(value: Column, dtype: DataType) -> Column:
    """Extract a JSON array of nullable ``dtype`` elements. Return null on a type mismatch."""
    type_matches = schema_of_variant(value).rlike(
        f"^ARRAY<(VOID|{_JSON_TYPES[dtype]})>$"
    )
    return when(
        type_matches, try_variant_get(value, "$", f"array<{dtype.simpleString()}>")
    )


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other value."""
    return array_size(try_variant_get(value, "$", "array<variant>"))
