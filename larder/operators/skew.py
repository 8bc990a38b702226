"""Mitigate data skew in windows and joins by splitting hot groups into slices.

A window sends all rows for a key to one task. Operators that scan a key's rows in order therefore
partition by key *and slice*, and propagate a partial aggregate from each slice to the later ones.
Joins need no ordering, so they replicate the other side to every slice instead.

Slice boundaries are estimated from a sample. The sample affects only partitioning: every row is
processed, and results are the same for any boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from larder.functions.numbers import fill_null
from larder.operators.reshape import with_pushdown_barrier
from larder.session import shuffle_partitions
from larder.settings import MIN_SLICE_ROWS

SLICE = "_slice"
LAST_SLICE = "_last_slice"

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
# Bounds the size of the sample and the broadcast boundary table, regardless of data volume.
MAX_SLICES = 65_536
# Log2 of the search tree's fan-out. Limits how many boundaries a row is compared with at a time,
# regardless of how many its group has.
_FAN_OUT_BITS = 6

_GROUP = "_group"
_CUTS = "_cuts"
_POINT = "_point"


def group_hash(keys: Sequence[str | Column]) -> Column:
    """Hash the group keys. Collisions are harmless: colliding groups just share boundaries."""
    return xxhash64(lit(0), *keys)


def salt() -> Column:
    """Return a tiebreaker for equal sort keys. Unlike a random salt, it is stable on reruns."""
    return F.hash(spark_partition_id())


def slice_count(spark: SparkSession) -> int:
    """Return the target number of slices for a group that contains every row."""
    return min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    return max(MIN_SLICE_ROWS.value(spark), math.ceil(row_count / slice_count(spark)))


def _point(sort_key: Column, spread_ties: bool) -> Column:
    """Build the struct of sort key and optional salt that orders a row within its group."""
    tiebreaker = salt() if spread_ties else lit(None).cast("int")
    return struct(sort_key.alias("position"), tiebreaker.alias("salt"))


@dataclass(frozen=True, eq=False)
class HotGroups:
    """Slice boundaries for groups too large for one task. Falsy if there are no such groups.

    Boundaries are collected to the driver, so they are identical for every consumer and rerun.
    """

    keys: tuple[str, ...]
    cuts: pa.Table | None = None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], sort_key: Column) -> HotGroups:
        """Sample ``df`` to find boundaries that split each hot group into roughly equal slices."""
        row_count = df.count()
        slice_size = _rows_per_slice(df.sparkSession, row_count)
        if row_count <= slice_size:
            return cls(tuple(keys))

        stride = min(SAMPLES_PER_SLICE, slice_size)
        sorted_points = sort_array(collect_list(_POINT))
        boundaries_df = (
            df.sample(stride / slice_size, seed=0)
            .select(
                group_hash(keys).alias(_GROUP), _point(sort_key, True).alias(_POINT)
            )
            .groupBy(_GROUP)
            .agg(
                F.filter(sorted_points, lambda _, i: (i > 0) & (i % stride == 0)).alias(
                    _CUTS
                )
            )
            .where(size(_CUTS) > 0)
        )
        return cls(tuple(keys), boundaries_df.toArrow())

    @classmethod
    def of_sample(
        cls, spark: SparkSession, keys: Sequence[str], sample_pdf: pd.DataFrame
    ) -> HotGroups:
        """Find boundaries from a sample with ``group``, ``position``, ``salt`` and ``weight``."""
        slice_size = _rows_per_slice(spark, round(sample_pdf["weight"].sum()))
        sorted_pdf = sample_pdf.sort_values(["group", "position", "salt"])
        preceding_weight = (
            sorted_pdf.groupby("group")["weight"].cumsum() - sorted_pdf["weight"]
        )
        slice_starts = sorted_pdf[
            (preceding_weight // slice_size).groupby(sorted_pdf["group"]).diff() > 0
        ]
        groups, group_offsets = np.unique(slice_starts["group"], return_index=True)
        points = pa.record_batch(
            {name: slice_starts[name] for name in ("position", "salt")}
        )
        boundaries = pa.ListArray.from_arrays(
            np.append(group_offsets, len(slice_starts)), points.to_struct_array()
        )
        return cls(tuple(keys), pa.table({_GROUP: groups, _CUTS: boundaries}))

    @classmethod
    def of_sizes(
        cls, sizes_df: DataFrame, keys: Sequence[str], size_col: str
    ) -> HotGroups:
        """Find hot groups from a table of group sizes. The result does not support ``slice``."""
        slice_size = _rows_per_slice(
            sizes_df.sparkSession, sizes_df.agg(F.sum(size_col)).first()[0] or 0
        )
        placeholder_boundaries = array_repeat(
            lit(0), (col(size_col) / slice_size).cast("int")
        )
        hot_groups_df = sizes_df.where(col(size_col) > slice_size)
        return cls(
            tuple(keys),
            hot_groups_df.select(group_hash(keys), placeholder_boundaries)
            .toDF(_GROUP, _CUTS)
            .toArrow(),
        )

    def __bool__(self) -> bool:
        return self.cuts is not None and self.cuts.num_rows > 0

    def slice(
        self, df: DataFrame, sort_key: Column, *, spread_ties: bool = False
    ) -> DataFrame:
        """Add ``SLICE``, which is non-decreasing in ``sort_key``, and the group's ``LAST_SLICE``.

        Rows with equal sort keys go to the lowest eligible slice, or across all eligible slices
        if ``spread_ties`` is set. Groups that are not hot have only slice 0.
        """
        sliced_df = self._with_last_slice(df).withColumn(SLICE, lit(0))
        if not self:
            return sliced_df
        search_cols = {
            _GROUP: group_hash(self.keys),
            _POINT: _point(sort_key, spread_ties),
        }
        sliced_df = sliced_df.withColumns(search_cols)
        # Traverse a search tree. Each level joins the few boundaries around the row, then runs a
        # binary search over them, unrolled so that it stays within whole-stage codegen.
        num_bits = pc.max(pc.list_value_length(self.cuts[_CUTS])).as_py().bit_length()
        for low_bit in reversed(range(0, num_bits, _FAN_OUT_BITS)):
            level_df = df.sparkSession.createDataFrame(self._level(1 << low_bit))
            sliced_df = sliced_df.join(broadcast(level_df), [_GROUP, SLICE], "left")
            for bit in reversed(range(min(_FAN_OUT_BITS, num_bits - low_bit))):
                index = (
                    f"({SLICE} >> {low_bit}) % {1 << _FAN_OUT_BITS} + {(1 << bit) - 1}"
                )
                step = f"if(get({_CUTS}, {index}) <= {_POINT}, {1 << low_bit + bit}, 0)"
                sliced_df = sliced_df.withColumn(SLICE, expr(f"{SLICE} + {step}"))
            # Block predicate pushdown: a filter expression would double in size at each step.
            sliced_df = sliced_df.drop(_CUTS).withColumn(
                SLICE, with_pushdown_barrier(col(SLICE))
            )
        return sliced_df.drop(_GROUP, _POINT)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a ``SLICE`` that distributes a hot group's rows across its slices, ignoring order."""
        slice_id = pmod(spark_partition_id(), col(LAST_SLICE) + 1)
        return self._with_last_slice(df).withColumn(SLICE, slice_id).drop(LAST_SLICE)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SLICE`` of its group."""
        slice_ids = explode(sequence(lit(0), LAST_SLICE))
        return self._with_last_slice(df).withColumn(SLICE, slice_ids).drop(LAST_SLICE)

    def _with_last_slice(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn(LAST_SLICE, lit(0))
        boundary_counts = {
            _GROUP: self.cuts[_GROUP],
            LAST_SLICE: pc.list_value_length(self.cuts[_CUTS]),
        }
        return (
            df.withColumn(_GROUP, group_hash(self.keys))
            .join(
                broadcast(df.sparkSession.createDataFrame(pa.table(boundary_counts))),
                _GROUP,
                "left",
            )
            .withColumn(LAST_SLICE, fill_null(LAST_SLICE))
            .drop(_GROUP)
        )

    def _level(self, stride: int) -> pa.Table:
        """Build one level of the search tree.

        Each node is keyed by group and starting slice, and holds every ``stride``-th boundary in
        its range.
        """
        boundary_lists = self.cuts[_CUTS].combine_chunks()
        node_width = stride << _FAN_OUT_BITS
        nodes = [
            (
                group_index,
                node_start - start,
                range(
                    node_start + stride - 1,
                    min(node_start + node_width - 1, stop),
                    stride,
                ),
            )
            for group_index, (start, stop) in enumerate(
                pairwise(boundary_lists.offsets.to_pylist())
            )
            for node_start in range(start, stop, node_width)
        ]
        group_indices, slice_ids, index_ranges = zip(*nodes)
        boundary_indices = pa.array(map(list, index_ranges), pa.list_(pa.int32()))
        boundaries = pa.ListArray.from_arrays(
            boundary_indices.offsets,
            boundary_lists.values.take(boundary_indices.values),
        )
        groups = self.cuts[_GROUP].take(list(group_indices))
        return pa.table(
            {_GROUP: groups, SLICE: pa.array(slice_ids, pa.int32()), _CUTS: boundaries}
        )
