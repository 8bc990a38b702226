"""Exact trailing aggregates at arbitrary timestamps.

Most entities have few events per window, so a sliding window frame is the cheapest way to
aggregate them. However, Spark recomputes the frame for every row and processes each entity in one
task, so hot keys are detected first and routed to ``time_blocks``, which avoids both problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lead, lit, size, timestamp_micros

from larder.functions.moments import Moments
from larder.functions.times import epoch_micros, floor_div, micros, within
from larder.operators.extent import TimeExtent
from larder.operators.joins import salted_join, union_all
from larder.operators.time_blocks import ASKED, TICK, block_width, trailing_by_blocks
from larder.operators.trailing import AggregationSpec
from larder.session import truncate_lineage
from larder.settings import MAX_FRAME_ROWS

_PEAK, _ROWS, _BUSY = "_peak", "_rows", "_busy"


def trailing_at_times(
    events: DataFrame, spec: AggregationSpec, query_times: DataFrame | None = None
) -> DataFrame:
    """Aggregate at each distinct entity and timestamp in ``query_times`` (default: ``events``).

    Returns the window columns documented in ``trailing``, except the lifetime columns and
    ``last_event``.
    """
    peak = col(_PEAK)
    max_frame_rows = MAX_FRAME_ROWS.value(events.sparkSession)
    timeline = _build_timeline(events, spec, query_times)
    hot_keys = truncate_lineage(
        _peak_rows_per_window(timeline, spec).filter(peak > max_frame_rows)
    )
    if hot_keys.isEmpty():
        result_df = _trailing_by_frames(timeline, spec)
    else:
        joined = salted_join(timeline, hot_keys, spec.keys, group_size=_ROWS).drop(
            _ROWS
        )
        flagged_df = truncate_lineage(
            joined.withColumn(_BUSY, peak.isNotNull()), apart_by=[_BUSY]
        )
        width = block_width(spec, peak, max_frame_rows)
        frame_results = _trailing_by_frames(flagged_df.filter(~col(_BUSY)), spec)
        block_results = trailing_by_blocks(flagged_df.filter(_BUSY), spec, width)
        result_df = frame_results.unionByName(block_results)
    return result_df.withColumn(spec.time, timestamp_micros(TICK)).drop(TICK)


def _build_timeline(
    events: DataFrame, spec: AggregationSpec, query_times: DataFrame | None
) -> DataFrame:
    """Union events and query times (flagged ``ASKED``), with epoch microseconds in ``TICK``."""
    tick = epoch_micros(spec.time).alias(TICK)
    query_dfs = []
    if query_times is not None:
        time_range = TimeExtent.of(query_times, spec.time).looking_back(spec.window)
        events = events.filter(within(spec.time, *time_range))
        query_dfs = [
            spec.usable(query_times).select(*spec.keys, tick, lit(True).alias(ASKED))
        ]
    columns = *spec.grain, spec.value, tick, lit(query_times is None).alias(ASKED)
    return union_all([spec.usable(events).select(*columns), *query_dfs])


def _peak_rows_per_window(timeline: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Count each entity's total rows and its peak rows per tumbling window.

    A sliding window of the same duration overlaps two tumbling windows.
    """
    period = floor_div(col(TICK), micros(spec.window))
    period_counts = timeline.groupBy(*spec.keys, period).count()
    aggs = F.max("count").alias(_PEAK), F.sum("count").alias(_ROWS)
    return period_counts.groupBy(*spec.keys).agg(*aggs)


def _trailing_by_frames(timeline: DataFrame, spec: AggregationSpec) -> DataFrame:
    entity_window = Window.partitionBy(*spec.keys).orderBy(TICK)
    frames = {
        span: entity_window.rangeBetween(-micros(duration), Window.currentRow)
        for span, duration in spec.spans.items()
    }
    aggs = []
    for span, frame in frames.items():
        aggs += Moments.of(col(spec.value), frame).named(span)
    if spec.category:
        categories = collect_set(spec.category).over(frames["window"])
        aggs.append(size(categories).cast("long").alias("window_categories"))

    # Rows with the same timestamp share the same frames, so deduplicate by keeping the last one.
    is_last = ~lead(TICK).over(entity_window).eqNullSafe(col(TICK))
    is_queried = F.max(ASKED).over(
        entity_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    aggregated = timeline.select(
        *spec.keys, TICK, (is_last & is_queried).alias(ASKED), *aggs
    )
    return aggregated.filter(ASKED).drop(ASKED)
