"""Trailing window aggregates for high-volume entities, computed in parallel at the cost of a sort.

Time is split into blocks whose width evenly divides the window length. A window ending at a given
time then has three parts:

    | tail of the first block | full blocks | head of the last block, up to the window end |

The head is a running aggregate within the block. For the tail, a copy of the events is shifted
forward by the window length, which places it in the same block as the head. The tail is then a
reverse running aggregate over the shifted copies at or after the window end. Full blocks use the
same two running aggregates one level up, over one partial aggregate per block. No task has to sort
more than one block of events at a time.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    pmod,
    when,
)

from larder.functions.moments import Moments
from larder.functions.numbers import fill_null
from larder.functions.times import DAY, HOUR, floor_div, micros
from larder.operators.joins import union_all
from larder.operators.reshape import inline_rows
from larder.operators.trailing import AggregationSpec

BLOCK_WIDTHS = (
    DAY,
    4 * HOUR,
    timedelta(minutes=30),
    timedelta(minutes=5),
    timedelta(seconds=30),
)

# A row's timestamp in microseconds, and whether aggregates are requested at that timestamp.
TICK, ASKED = "_tick", "_asked"

# The start timestamp of a row's block, and the block width for its entity.
_BLOCK, _WIDTH = "_block", "_width"
# A row's partial aggregate, and its delta to the distinct category count.
_PART = "_part"
_CATEGORY_CHANGE = "_category_change"
# The index of the window a row applies to (null for all windows), and the row's time shift.
_SPAN, _MOVED_BY = "_span", "_moved_by"


def block_width(
    spec: AggregationSpec, rows_per_window: Column, max_rows_per_block: int
) -> Column:
    """Return the largest block width within ``max_rows_per_block``, or the smallest if none fits."""
    window_lengths = [micros(length) for length in spec.spans.values()]
    *larger_widths, min_width = (
        math.gcd(micros(width), *window_lengths) for width in BLOCK_WIDTHS
    )
    width_limit = float(micros(spec.window)) * max_rows_per_block / rows_per_window
    return coalesce(
        *(when(width_limit >= width, width) for width in larger_widths), lit(min_width)
    )


def trailing_by_blocks(
    df: DataFrame, spec: AggregationSpec, width: Column
) -> DataFrame:
    """Compute the window aggregates for each entity and ``TICK`` where ``ASKED`` is true.

    ``width`` comes from ``block_width`` and must be the same for all rows of an entity.
    """
    df = df.withColumn(_WIDTH, width)
    input_dfs = [df.withColumn(_CATEGORY_CHANGE, lit(0))]
    if spec.category:
        input_dfs.append(_category_changes(df, spec))
    block_start = (col(TICK) - pmod(TICK, _WIDTH)).alias(_BLOCK)
    ticks_df = (
        union_all(input_dfs)
        .groupBy(*spec.keys, block_start, TICK)
        .agg(*Moments.of(col(spec.value)).named(_PART), *_marker_aggregates())
    )
    timeline_df = union_all(
        [_with_shifted_copies(ticks_df, spec), _aggregate_full_blocks(ticks_df, spec)]
    )
    return _aggregate_partial_blocks(timeline_df, spec)


def _marker_aggregates() -> list[Column]:
    return [
        bool_or(ASKED).alias(ASKED),
        F.sum(_CATEGORY_CHANGE).alias(_CATEGORY_CHANGE),
    ]


def _category_changes(df: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Emit +1 when a category enters an entity's window and -1 when it expires from it."""
    window_length = micros(spec.window)
    first_seen = col("_first")
    last_seen = col("_last")
    category_window = Window.partitionBy(*spec.grain).orderBy(first_seen)
    enters_window = fill_null(
        first_seen - lag(last_seen).over(category_window) > window_length, True
    )
    exits_window = fill_null(
        lead(first_seen).over(category_window) - last_seen > window_length, True
    )
    deltas = [
        {TICK: col("_enters"), _CATEGORY_CHANGE: 1},
        {TICK: col("_has_left"), _CATEGORY_CHANGE: -1},
    ]
    return (
        df.filter(col(spec.category).isNotNull())
        # Gaps within a window-length period cannot exceed the window, so min and max suffice.
        .groupBy(
            *spec.grain, _WIDTH, floor_div(col(TICK), window_length).alias("_period")
        )
        .agg(F.min(TICK).alias("_first"), F.max(TICK).alias("_last"))
        .withColumns(
            {
                "_enters": when(enters_window, first_seen),
                "_has_left": when(exits_window, last_seen + (window_length + 1)),
            }
        )
        .select(*spec.keys, _WIDTH, inline_rows(deltas))
        .filter(col(TICK).isNotNull())
    )


def _with_shifted_copies(ticks_df: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Keep each row for all windows and add one copy per window, shifted forward by its length."""
    shifts = [{_SPAN: None, _MOVED_BY: 0}]
    shifts += [
        {_SPAN: i, _MOVED_BY: micros(length)}
        for i, length in enumerate(spec.spans.values())
    ]
    offset = col(_MOVED_BY)
    is_original = col(_MOVED_BY) == 0
    return (
        ticks_df.select("*", inline_rows(shifts))
        .filter(is_original | (Moments.read(_PART).count > 0))
        .withColumns({name: col(name) + offset for name in (TICK, _BLOCK)})
        .withColumns(
            {name: when(is_original, col(name)) for name in (ASKED, _CATEGORY_CHANGE)}
        )
    )


def _aggregate_full_blocks(ticks_df: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Aggregate each window's full blocks into one row at the start of every requested block."""
    keys = spec.keys
    moments = Moments.read(_PART)
    is_shifted = col(_MOVED_BY) > 0
    preceding_frame = Window.unboundedPreceding, -1

    preceding_blocks = (
        Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(*preceding_frame)
    )
    shifts = [
        {
            _SPAN: i,
            _MOVED_BY: offset,
            "_period": floor_div(col(_BLOCK) + offset, length),
        }
        for i, length in enumerate(map(micros, spec.spans.values()))
        for offset in (0, length)
    ]
    blocks_df = (
        ticks_df.groupBy(*keys, _BLOCK)
        .agg(*moments.merged().named(_PART), *_marker_aggregates())
        .withColumn(_CATEGORY_CHANGE, F.sum(_CATEGORY_CHANGE).over(preceding_blocks))
        .select("*", inline_rows(shifts))
        .withColumn(_BLOCK, col(_BLOCK) + col(_MOVED_BY))
    )

    period_window = Window.partitionBy(*keys, _SPAN, "_period")
    head = moments.only(~is_shifted).merged(
        period_window.orderBy(_BLOCK).rangeBetween(*preceding_frame)
    )
    tail = moments.only(is_shifted).merged(
        period_window.orderBy(desc(_BLOCK)).rangeBetween(*preceding_frame)
    )
    return (
        blocks_df.select("*", *head.named("_head"), *tail.named("_tail"))
        .filter(col(ASKED) & ~is_shifted)
        .select(
            *keys,
            _BLOCK,
            _SPAN,
            _MOVED_BY,
            col(_BLOCK).alias(TICK),
            # Keep the total delta from preceding blocks on one row only, to avoid double counting.
            when(col(_SPAN) == 0, col(_CATEGORY_CHANGE)).alias(_CATEGORY_CHANGE),
            *(Moments.read("_head") + Moments.read("_tail")).named(_PART),
        )
    )


def _aggregate_partial_blocks(
    timeline_df: DataFrame, spec: AggregationSpec
) -> DataFrame:
    """At each timestamp, merge the block's unshifted rows up to it and shifted rows from it on."""
    moments = Moments.read(_PART)
    is_shifted = col(_MOVED_BY) > 0
    block_window = Window.partitionBy(*spec.keys, _BLOCK)
    forward_window = block_window.orderBy(TICK)
    reverse_window = block_window.orderBy(desc(TICK))

    tail_cols, head_cols, output_cols = [], [], []
    for i, span in enumerate(spec.spans):
        applies_to_span = fill_null(col(_SPAN) == i, True)
        tail_cols += (
            moments.only(applies_to_span & is_shifted)
            .merged(reverse_window)
            .named(f"_tail_{span}")
        )
        head_cols += (
            moments.only(applies_to_span).merged(forward_window).named(f"_head_{span}")
        )
        output_cols += (
            Moments.read(f"_tail_{span}") + Moments.read(f"_head_{span}")
        ).named(span)
    if spec.category:
        head_cols.append(
            F.sum(_CATEGORY_CHANGE).over(forward_window).alias("window_categories")
        )
        output_cols.append(col("window_categories"))
    return (
        timeline_df.select("*", *tail_cols)
        .filter(~is_shifted)
        .select("*", *head_cols)
        .filter(ASKED)
        .select(*spec.keys, TICK, *output_cols)
    )
