"""Per-entity event aggregates over trailing windows, at a single point in time.

``daily`` evaluates the same windows at every midnight and ``event_time`` at arbitrary times. All
three return the same columns, so they can share one set of feature expressions:

- ``window_*``, ``recent_*`` and ``lifetime_*``: the ``Moments`` of the value over each span;
- ``window_categories``: the number of distinct non-null categories in the window;
- ``lifetime_top_category``: the most frequent category so far, the first by code point on a tie;
- ``last_event``: the timestamp of the latest event so far.

Window bounds are inclusive, and events after the evaluation time are always excluded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, struct, when

from larder.functions.moments import Moments
from larder.functions.times import DAY, WEEK, in_trailing_window, within
from larder.operators.joins import all_not_null
from larder.operators.latest import top_per_group


@dataclass(frozen=True)
class AggregationSpec:
    """The event columns to aggregate and the windows to aggregate them over."""

    keys: tuple[str, ...]
    time: str
    value: str
    category: str | None = None
    window: timedelta = 30 * DAY
    recent: timedelta | None = WEEK

    def __post_init__(self) -> None:
        if not all(
            timedelta(0) < length <= self.window for length in self.spans.values()
        ):
            raise ValueError(
                "windows must be positive, and the recent one must not be the longer"
            )

    @property
    def spans(self) -> dict[str, timedelta]:
        """The window lengths, keyed by output column prefix."""
        recent = {} if self.recent is None else {"recent": self.recent}
        return {"window": self.window, **recent}

    @property
    def grain(self) -> list[str]:
        """The grouping columns: the entity keys plus the category column, if any."""
        return [*self.keys, self.category] if self.category else list(self.keys)

    def usable(self, events_df: DataFrame) -> DataFrame:
        """Drop events with a null entity key or timestamp."""
        return events_df.filter(all_not_null([*self.keys, self.time]))


def category_sort_key(category_col: str, event_count: Column) -> Column:
    """Build a key that sorts the most frequent category first. Null categories get a null key."""
    sort_key = struct(
        (-event_count).alias("behind"), col(category_col).alias("category")
    )
    return when(col(category_col).isNotNull() & (event_count > 0), sort_key)


def summarize(
    events_df: DataFrame, spec: AggregationSpec, **span_filters: Column
) -> DataFrame:
    """Aggregate the events matching each named filter per entity, in a single scan.

    Grouping by category first turns the distinct count and the mode into simple aggregates, so
    each stage uses partial aggregation before its shuffle and none keeps a set per entity.
    """
    value = col(spec.value)
    category_col = spec.category
    category_aggs = [F.max(spec.time).alias("last_event")]
    for span, in_span in span_filters.items():
        category_aggs += Moments.of(when(in_span, value)).named(span)
        category_aggs.append(count_if(in_span).alias(f"{span}_events"))
    by_category_df = (
        events_df.filter(all_not_null(spec.keys))
        .groupBy(*spec.grain)
        .agg(*category_aggs)
    )
    if category_col is None:
        return by_category_df

    entity_aggs = [F.max("last_event").alias("last_event")]
    for span in span_filters:
        sort_key = category_sort_key(category_col, col(f"{span}_events"))
        entity_aggs += Moments.read(span).merged().named(span)
        entity_aggs += [
            F.sum(f"{span}_events").alias(f"{span}_events"),
            count(sort_key).alias(f"{span}_categories"),
            F.min(sort_key)["category"].alias(f"{span}_top_category"),
        ]
    return by_category_df.groupBy(*spec.keys).agg(*entity_aggs)


def trailing_at(
    events_df: DataFrame,
    spec: AggregationSpec,
    as_of: datetime,
    *,
    lifetime: bool = False,
) -> DataFrame:
    """Return one row of aggregates per entity with an event in the window ending at ``as_of``.

    Events before the window are read only if the ``lifetime`` columns are requested.
    """
    span_filters = {
        span: in_trailing_window(spec.time, as_of, length)
        for span, length in spec.spans.items()
    }
    if lifetime:
        span_filters["lifetime"] = within(spec.time, None, as_of)
    filtered_df = events_df.filter(span_filters["lifetime" if lifetime else "window"])
    is_active = in_trailing_window("last_event", as_of, spec.window)
    return summarize(filtered_df, spec, **span_filters).filter(is_active)


def top_categories(
    events_df: DataFrame, spec: AggregationSpec, as_of: datetime, top_n: int
) -> DataFrame:
    """Return each entity's ``top_n`` categories up to ``as_of``, ranked by ``event_count``."""
    counts_df = (
        events_df.filter(all_not_null(spec.grain) & within(spec.time, None, as_of))
        .groupBy(*spec.grain)
        .agg(count(lit(1)).alias("event_count"))
    )
    order_by = [desc("event_count"), asc(spec.category)]
    return top_per_group(counts_df, spec.keys, order_by, top_n, "category_rank")
