"""Daily snapshots of trailing aggregates at midnight, computed in one scan of the events.

Events are first pre-aggregated per entity and *slot*. Midnight of day ``d`` is slot ``2d`` and
the rest of that day is slot ``2d + 1``, so a window with inclusive midnight bounds is an exact
range of slots. After that, even a hot entity's row count is bounded by the number of days and
categories, so one more shuffle by entity is enough for all remaining steps.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
    xxhash64,
)

from larder.functions.moments import Moments
from larder.functions.numbers import fill_null
from larder.functions.times import (
    DAY,
    epoch_day,
    epoch_micros,
    floor_div,
    micros,
    midnight,
    period_number,
    within,
)
from larder.operators.trailing import AggregationSpec, category_sort_key
from larder.session import shuffle_partitions

_SLOT = "_slot"
_DAY = "_day"
_AT = "_at"
_PART = "_part"

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _slot(time_col: str) -> Column:
    past_midnight = pmod(epoch_micros(time_col), lit(micros(DAY))) > 0
    return period_number(time_col, DAY) * 2 + past_midnight.cast("long")


def _slot_count(duration: timedelta) -> int:
    if duration % DAY:
        raise ValueError(f"daily snapshots need windows of whole days, not {duration}")
    return 2 * duration.days


def _slot_to_day(slot: Column) -> Column:
    return floor_div(slot, 2)


def _snapshot_days_for_slot(spec: AggregationSpec, start: date, end: date) -> Column:
    """Return the days from ``start`` to ``end`` whose snapshot window contains the row's slot."""
    slot = col(_SLOT)
    first_day = greatest(_slot_to_day(slot + 1), lit(epoch_day(start)))
    last_day = least(_slot_to_day(slot + _slot_count(spec.window)), lit(epoch_day(end)))
    return when(first_day <= last_day, sequence(first_day, last_day)).otherwise(array())


def trailing_daily(
    events: DataFrame, spec: AggregationSpec, start: date, end: date
) -> DataFrame:
    """Aggregate per entity at each midnight from ``start`` to ``end``, omitting empty windows."""
    # Events before the first window only affect lifetime aggregates, so they share one slot.
    min_slot = 2 * epoch_day(start) - _slot_count(spec.window) - 1
    usable_df = spec.usable(events).filter(within(spec.time, None, midnight(end)))
    partials = _partial_aggregates(
        usable_df, spec, greatest(_slot(spec.time), lit(min_slot))
    )
    return _merge_partials_by_day(
        partials, spec, _snapshot_days_for_slot(spec, start, end)
    )


def trailing_on_event_days(events: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Aggregate per entity as of the start of each day on which it has an event.

    Days with an empty window are omitted.
    """
    partials = _partial_aggregates(spec.usable(events), spec, _slot(spec.time))
    entity_window = Window.partitionBy(*spec.keys).orderBy(_SLOT)
    lookahead = entity_window.rangeBetween(
        Window.currentRow, _slot_count(spec.window) + 1
    )
    return _merge_partials_by_day(
        partials, spec, collect_set(_slot_to_day(col(_SLOT))).over(lookahead)
    )


def _partial_aggregates(
    events: DataFrame, spec: AggregationSpec, slot: Column
) -> DataFrame:
    """Pre-aggregate events to one row per entity and slot, partitioned by entity."""
    by_category = events.groupBy(*spec.grain, slot.alias(_SLOT)).agg(
        *Moments.of(col(spec.value)).named(_PART),
        count(lit(1)).alias("_events"),
        F.max(spec.time).alias("last_event"),
    )
    by_category = by_category.repartition(
        shuffle_partitions(events.sparkSession), *spec.keys
    )
    if spec.category is None:
        return by_category

    # Sessionize each category's slots: a gap longer than the trailing window starts a new session.
    # A window's distinct category count equals the number of sessions it overlaps.
    window = Window.partitionBy(*spec.grain).orderBy(_SLOT)
    max_gap = _slot_count(spec.window)
    has_category = col(spec.category).isNotNull()
    is_start = has_category & fill_null(
        col(_SLOT) - lag(_SLOT).over(window) > max_gap, True
    )
    is_end = has_category & fill_null(
        lead(_SLOT).over(window) - col(_SLOT) > max_gap, True
    )
    # Lifetime counts only increase, so the running minimum sort key gives the current top category.
    sort_key = category_sort_key(spec.category, F.sum("_events").over(window))
    return (
        by_category.withColumns(
            {"_opens": is_start, "_closes": is_end, "_standing": sort_key}
        )
        .groupBy(*spec.keys, _SLOT)
        .agg(
            *Moments.read(_PART).merged().named(_PART),
            F.max("last_event").alias("last_event"),
            count_if("_opens").alias("_opens"),
            count_if("_closes").alias("_closes"),
            F.min("_standing").alias("_standing"),
        )
    )


def _merge_partials_by_day(
    partials: DataFrame, spec: AggregationSpec, days: Column
) -> DataFrame:
    """Merge partial aggregates into window and lifetime aggregates for their snapshot ``days``.

    The partials are exploded after the last shuffle and feed directly into a hash aggregate,
    which is several times faster than a sliding window frame.
    """
    keys = spec.keys
    day = col(_DAY)
    moments = Moments.read(_PART)
    # An extra copy with a null day keeps each partial as its own row for the running aggregates.
    exploded_df = (
        # Sorting keeps an entity's partials adjacent, so its sums stay in the CPU cache.
        partials.sortWithinPartitions(*keys, _SLOT)
        .withColumn(_DAY, days)
        .withColumn(_DAY, explode_outer(array_append(day, lit(None).cast("long"))))
        .withColumn(_AT, coalesce(day * 2, col(_SLOT)))
    )
    age = col(_AT) - col(_SLOT)
    in_span = {
        span: age.between(0, _slot_count(duration))
        for span, duration in spec.spans.items()
    }
    in_window = in_span["window"]
    group_cols = [*keys, _AT, _DAY]
    aggs = [
        c for span in in_span for c in moments.only(in_span[span]).merged().named(span)
    ]
    aggs.append(F.max(when(in_window, col("last_event"))).alias("last_event"))

    running_window = Window.partitionBy(*keys).orderBy(_AT)
    is_partial = day.isNull()
    running_aggs = (
        Moments.read("window").only(is_partial).merged(running_window).named("lifetime")
    )
    if spec.category:
        # A hash aggregate supports strings in its grouping key, but not in its buffer.
        group_cols.append(when(is_partial, col("_standing")).alias("_standing"))
        aggs += [F.sum(when(in_window, col(c))).alias(c) for c in ("_opens", "_closes")]
        # A window overlaps the sessions still open at its end plus those that ended within it.
        n_open = F.sum(when(is_partial, col("_opens") - col("_closes"))).over(
            running_window
        )
        running_aggs.append((n_open + col("_closes")).alias("window_categories"))
        running_aggs.append(
            F.min("_standing")
            .over(running_window)["category"]
            .alias("lifetime_top_category")
        )
    return (
        exploded_df.groupBy(*group_cols)
        .agg(*aggs)
        .select(
            "*", timestamp_micros(day * micros(DAY)).alias(spec.time), *running_aggs
        )
        .dropna(subset=[_DAY, "last_event"])
        .drop(_AT, _DAY, "_standing", "_opens", "_closes")
    )


def approx_active_entities(
    events: DataFrame, spec: AggregationSpec, start: date, end: date
) -> DataFrame:
    """Return the exact ``event_count`` and estimated ``entity_count`` per ``snapshot_date`` window.

    Each task builds one HyperLogLog sketch per slot, and only the sketches are shuffled.
    """
    window_counts = (
        spec.usable(events)
        .filter(within(spec.time, midnight(start) - spec.window, midnight(end)))
        .groupBy(_slot(spec.time).alias(_SLOT))
        .agg(
            count(lit(1)).alias("events"),
            hll_sketch_agg(xxhash64(*spec.keys), _SKETCH_BITS).alias("entities"),
        )
        .withColumn(_DAY, explode(_snapshot_days_for_slot(spec, start, end)))
        .groupBy(_DAY)
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("entities")).alias("entities"),
        )
    )
    calendar = events.sparkSession.range(
        epoch_day(start), epoch_day(end) + 1, 1, 1
    ).toDF(_DAY)
    return calendar.join(window_counts, _DAY, "left").select(
        date_from_unix_date(col(_DAY).cast("int")).alias("snapshot_date"),
        fill_null("events").alias("event_count"),
        fill_null("entities").alias("entity_count"),
    )


def approx_snapshot_rows(
    events: DataFrame, spec: AggregationSpec, start: date, end: date
) -> int:
    """Estimate the average number of rows ``trailing_daily`` returns per snapshot."""
    daily_counts = approx_active_entities(events, spec, start, end)
    return round(daily_counts.agg(fill_null(avg("entity_count"))).first()[0])
