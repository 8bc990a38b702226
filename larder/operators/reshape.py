"""Reshape columns into rows to report on many columns in a single table scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, inline, lit, struct

RowSpecs = Iterable[Mapping[str, object]]


def _to_struct_array(row_specs: RowSpecs) -> Column:
    return array(
        *(struct(*(lit(spec[name]).alias(name) for name in spec)) for spec in row_specs)
    )


def inline_rows(row_specs: RowSpecs) -> Column:
    """Return a ``select`` generator emitting one row per mapping of names to columns or literals."""
    return inline(_to_struct_array(row_specs))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark cannot inline it into downstream filters."""
    return explode(array(expr))


def aggregate_report(
    df: DataFrame, row_specs: RowSpecs, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a report in a single aggregation, with one row per group and row spec."""
    return (
        df.groupBy(*group_cols)
        .agg(_to_struct_array(row_specs).alias("lines"))
        .select(*group_cols, inline("lines"))
    )


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features into ``feature_name`` and ``value`` rows, casting to double."""
    value_cols = [col(name).cast("double").alias(name) for name in feature_cols]
    return df.unpivot(list(id_cols), value_cols, "feature_name", "value")


def with_global_aggregate(
    report_df: DataFrame, output_col: str, agg_expr: Column
) -> DataFrame:
    """Add an aggregate over the entire report to each of its rows.

    This collects the report into a single row. Use it only for reports whose size is independent
    of the data, such as those with one row per rule or view.
    """
    collected_rows = collect_list(struct(*report_df.columns)).alias("lines")
    return report_df.agg(collected_rows, agg_expr.alias(output_col)).select(
        inline("lines"), output_col
    )
