"""Entity key formatting. The standard format is a letter prefix and a zero-padded number."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    when,
)


def format_entity_id(number: Column, prefix: str, width: int) -> Column:
    """Zero-pad ``number`` to at least ``width`` digits, never truncating, and add ``prefix``."""
    digits = regexp_replace(number.cast("string"), "^0+", "")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)


def normalize_entity_id(key: Column, prefix: str, width: int) -> Column:
    """Normalize a key's surrounding spaces, case and padding. Return null if it is malformed."""
    number = regexp_extract(key, rf"\A *(?i:{re.escape(prefix)})?([0-9]+) *\z", 1)
    return when(number != "", format_entity_id(number, prefix, width))
