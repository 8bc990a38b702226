"""Null-aware arithmetic helpers that never raise on division by zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from larder.schemas import DOUBLE


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` at ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def fill_null(value: Column | str, default: object = 0) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return coalesce(value, lit(default))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 for a null input or zero denominator."""
    return fill_null(try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null for a null input or zero denominator."""
    return try_divide(numerator * 100.0, denominator)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, matching NumPy: scale, round to an integer, then scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_doubles(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Apply half-to-even rounding to every double column of ``df``."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns(
        {name: round_half_even(col(name), decimals) for name in double_cols}
    )
