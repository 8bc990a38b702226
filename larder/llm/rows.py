"""Document keys that tolerate null or duplicate ids, and helpers for intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, xxhash64

from larder.llm.tasks import text_or_empty
from larder.session import truncate_lineage, with_settings

# Non-null join key. Rows with the same key have the same id and text, and so the same result.
KEY = ("id_hash", "text_hash")
KEY_SCHEMA = "id_hash long, text_hash long"


def key_columns() -> list[Column]:
    """Return the two hash expressions that make up a document's ``KEY``."""
    return [xxhash64("doc_id"), xxhash64("text")]


def keyed_texts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each document's ``KEY``, its non-null ``text`` and any ``extra_cols``."""
    key_cols = (expr.alias(name) for expr, name in zip(key_columns(), KEY))
    return docs_df.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def unused_name(df: DataFrame, name: str = "_result") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unused_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_attributes(
    docs_df: DataFrame,
    attrs_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``attrs_df`` on ``KEY`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    ``attrs_df`` must have at most one row per ``KEY``. The key includes the id, so duplicate texts
    are spread across partitions instead of skewing the join.
    """
    temp_col = unused_name(docs_df)
    condition = [
        expr == col(temp_col)[field] for expr, field in zip(key_columns(), KEY)
    ]
    joined_df = docs_df.join(
        attrs_df.select(F.struct("*").alias(temp_col)), condition, "left"
    )
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    A job's peak disk usage is then that of its largest step, not the sum of all steps.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with with_settings(df.sparkSession, cleanup_conf):
        return truncate_lineage(df)


def collect_most_frequent(df: DataFrame, column: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` of a column's most frequent values, along with their ``count``.

    To avoid a sort, the count threshold is the lowest power of two that stays within the limit.
    """
    df = stored(df.select(column, "count"))
    histogram = (
        df.groupBy(floor(log2("count")).alias("power")).agg(count("*")).collect()
    )
    running_total = 0
    for power, n_values in sorted(histogram, reverse=True):
        running_total += n_values
        if running_total > limit:
            return df.filter(floor(log2("count")) > power).toArrow()
    return df.toArrow()
