"""Deterministic, seeded samples and splits that are independent of row order and partitioning."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    pmod,
    rint,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from larder.operators.ranks import WEIGHT_BELOW, TOTAL_WEIGHT, with_ranks
from larder.session import truncate_lineage, shuffle_partitions

_COPIES = "_copies"
_COPY = "_copy"
_DRAW = "_draw"
_BUCKET = "_bucket"
# Bounds the row count of the bucket size table, the only table that sampling broadcasts.
_NUM_BUCKETS = 2**16


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in (0, 1] determined by the seed and the given columns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 11) + 1) / float(2**53)


def first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in ascending order of all columns, nulls last."""
    # Each task sends ``num_rows`` rows to the final task, so coalesce to avoid one per file split.
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return (
        df.coalesce(num_partitions)
        .orderBy(*map(asc_nulls_last, df.columns))
        .limit(num_rows)
    )


def exact_sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows (or all, if fewer) uniformly without replacement.

    Each row gets an exponential draw, and the rows with the smallest draws are selected. Duplicate
    rows are indistinguishable, so they are counted and their draws are generated in ascending
    order: the gap before the k-th smallest of n is exponential with rate n - k + 1. Only the first
    ``sample_size`` draws can be selected, so a row with a billion duplicates costs no more than
    one with ``sample_size``.
    """
    columns = df.columns
    gap = _exponential_draw(columns, col(_COPY), seed) / (col(_COPIES) - col(_COPY) + 1)
    return (
        _filter_sample_candidates(df, sample_size, seed)
        .groupBy(*columns)
        .agg(count(lit(1)).alias(_COPIES))
        .withColumn(_COPY, explode(sequence(lit(1), least(_COPIES, lit(sample_size)))))
        .withColumn(_DRAW, F.sum(gap).over(Window.partitionBy(*columns).orderBy(_COPY)))
        .orderBy(_DRAW, *columns)
        .limit(sample_size)
        .select(*columns)
    )


def _exponential_draw(
    columns: Sequence[str], duplicate_index: Column, seed: int
) -> Column:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    return -log(
        uniform(seed, *columns, *map(isnull, columns), duplicate_index.cast("long"))
    )


def _filter_sample_candidates(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Keep rows that could have one of the ``sample_size`` smallest draws, without shuffling them.

    A row's duplicate count is at most the size of its hash bucket, which gives a lower bound on
    its draws. The remaining candidates are rehashed into sparser buckets and filtered again until
    the set stops shrinking. The probability that fewer than ``sample_size`` draws fall below the
    threshold is less than 1e-40.
    """
    expected_candidates = 2 * sample_size + 200
    row_count = df.count()
    if expected_candidates >= row_count:
        return df
    threshold = -math.log1p(-expected_candidates / row_count)
    lower_bound = _exponential_draw(df.columns, lit(1), seed) / col(_COPIES)
    for iteration in itertools.count():
        bucketed_df = df.withColumn(
            _BUCKET, pmod(F.hash(lit(iteration), *df.columns), _NUM_BUCKETS)
        )
        bucket_sizes_df = bucketed_df.groupBy(_BUCKET).agg(count(lit(1)).alias(_COPIES))
        candidates_df = bucketed_df.join(broadcast(bucket_sizes_df), _BUCKET).filter(
            lower_bound <= threshold
        )
        if row_count <= _NUM_BUCKETS:
            return candidates_df.select(df.columns)
        df = truncate_lineage(candidates_df.select(df.columns))
        previous_count, row_count = row_count, df.count()
        if 2 * row_count > previous_count or row_count <= 4 * expected_candidates:
            return df


def stratified_split(
    df: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    test_fraction: float,
    seed: int,
    output_col: str = "split",
) -> DataFrame:
    """Assign each row to 'train' or 'test', stratified by ``label_col``.

    Each label's test count is ``test_fraction`` of its rows, rounded to the nearest integer.
    ``id_cols`` must together form a unique key.
    """
    ranked_df = with_ranks(
        df, [label_col], struct(uniform(seed, *id_cols).alias(_DRAW), *id_cols)
    )
    is_test = col(WEIGHT_BELOW) < rint(col(TOTAL_WEIGHT) * test_fraction)
    return ranked_df.select(
        *df.columns, when(is_test, "test").otherwise("train").alias(output_col)
    )
