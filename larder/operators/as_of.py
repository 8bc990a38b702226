"""As-of (point-in-time) join: match each spine row to the history row current at its timestamp.

The spine and a history are shuffled together once and scanned in time order, so the join costs
one sort regardless of how many rows a key has on each side. Hot keys are split into slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from larder.functions.numbers import fill_null
from larder.functions.times import epoch_micros, not_expired, within
from larder.operators.extent import TimeExtent
from larder.operators.joins import all_not_null, prefilter_by_keys, union_all
from larder.operators.profile import NULL_TIME_SENTINEL, TableProfile
from larder.operators.skew import LAST_SLICE, SLICE, HotGroups
from larder.schemas import require_columns
from larder.session import run_concurrently

# A history DataFrame, or a function that reads it for a given event time range.
HistoryRows = DataFrame | Callable[[datetime | None, datetime | None], DataFrame]

_POSITION, _IS_SPINE = "_position", "_is_spine"


@dataclass(frozen=True, eq=False)
class History:
    """The right side of an as-of join. The matched row is added as the struct column ``into``.

    ``order`` lists the event time column, then its tiebreakers. Rows older than ``max_age`` do not
    match. If ``known_from`` is set, a row cannot match before the timestamp in that column.
    """

    rows: HistoryRows
    keys: Sequence[str]
    into: str
    order: Sequence[str] = ("event_timestamp", "created_timestamp")
    max_age: timedelta | None = None
    known_from: str | None = None


def as_of_join(
    spine: DataFrame, *histories: History, time: str = "event_timestamp"
) -> DataFrame:
    """Join each spine row by key to the latest row of each history at or before its timestamp.

    The whole row is matched, so its nulls are never filled from an older row. Null join keys and
    timestamps never match. The spine is read more than once, so materialize it first if it is
    expensive to compute or nondeterministic.
    """
    join_keys = [key for history in histories for key in history.keys]
    require_columns(spine.columns, [*join_keys, time], "the spine")
    profile = TableProfile.of(spine, time, [history.keys for history in histories])
    spine_extent = profile.extent
    planning_tasks = (
        partial(_PlannedJoin, history, spine, time, spine_extent, sample)
        for history, sample in zip(histories, profile.samples)
    )
    joins = run_concurrently(spine.sparkSession, *planning_tasks)

    # The spine often starts long before any history. Rescanning it is cheaper than shuffling rows
    # that cannot match.
    starts = [join.extent.first for join in joins if join.extent.row_count]
    unmatched_dfs = []
    if (
        starts
        and min(starts) - spine_extent.first
        > (spine_extent.last - spine_extent.first) / 4
    ):
        is_covered = fill_null(
            reduce(or_, (join.covers_time() for join in joins)), False
        )
        spine, unmatched_dfs = spine.where(is_covered), [spine.where(~is_covered)]
    for join in joins:
        spine = join.apply(spine)
    return union_all([spine, *unmatched_dfs])


class _PlannedJoin:
    """A history pruned to the time range the spine can match, plus the hot keys across both."""

    def __init__(
        self,
        history: History,
        spine: DataFrame,
        time: str,
        spine_extent: TimeExtent,
        sample: pd.DataFrame,
    ) -> None:
        self.history, self.time = history, time
        keys, event_time = history.keys, history.order[0]
        time_range = spine_extent.looking_back(history.max_age)
        df = (
            history.rows
            if isinstance(history.rows, DataFrame)
            else history.rows(*time_range)
        )
        require_columns(df.columns, [*keys, *history.order], "the history")
        df = prefilter_by_keys(df.where(within(event_time, *time_range)), spine, keys)
        cast_keys = {key: col(key).cast(spine.schema[key].dataType) for key in keys}
        df = df.where(all_not_null(keys)).withColumns(cast_keys)
        profile = TableProfile.of(df, event_time, [keys])
        self.extent = profile.extent

        # History rows sort at 2t and spine rows at 2t + 1, so history comes first on a tie.
        visible_at = (
            greatest(event_time, history.known_from)
            if history.known_from
            else event_time
        )
        self.asked_at = (
            fill_null(epoch_micros(time), NULL_TIME_SENTINEL) * 2 + 1
        ).alias(_POSITION)
        self.versions = df.select(
            *keys,
            (epoch_micros(visible_at) * 2).alias(_POSITION),
            struct(*(name for name in df.columns if name not in keys)).alias(
                history.into
            ),
        )
        samples = pd.concat([sample, *profile.samples], ignore_index=True)
        samples["position"] = samples["position"] * 2 + (samples.index < len(sample))
        self.hot = HotGroups.of_sample(spine.sparkSession, keys, samples)

    def covers_time(self) -> Column:
        """Check whether a spine row's timestamp is in the range this history can match."""
        return within(self.time, *self.extent.looking_ahead(self.history.max_age))

    def apply(self, spine: DataFrame) -> DataFrame:
        """Add the matching history row to ``spine`` as a struct column."""
        history = self.history
        position = col(_POSITION)
        match = col(self.history.into)
        sort_key = struct(*(match[name] for name in history.order))
        latest = max_by(match, when(match.isNotNull(), sort_key))

        tagged_spine = spine.select("*", self.asked_at, lit(True).alias(_IS_SPINE))
        sides = tagged_spine, self.versions
        sliced_dfs = [
            self.hot.slice(side, position, spread_ties=True) for side in sides
        ]
        if self.hot:
            sliced_dfs.append(self._carried_into_slices(latest))

        running_window = (
            Window.partitionBy(*history.keys, SLICE)
            .orderBy(position.asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        is_fresh = not_expired(match[history.order[0]], self.time, history.max_age)
        valid_match = when(isnotnull(self.time) & is_fresh, match).alias(history.into)
        filled_df = union_all(sliced_dfs).withColumn(
            history.into, latest.over(running_window)
        )
        return filled_df.where(_IS_SPINE).select(*spine.columns, valid_match)

    def _carried_into_slices(self, latest: Column) -> DataFrame:
        """Return a seed row, without a position, per hot key slice: the latest of prior slices."""
        keys = self.history.keys
        match_col = self.history.into
        window = Window.partitionBy(*keys).orderBy(SLICE)
        end_slice = coalesce(lead(SLICE).over(window), col(LAST_SLICE))
        return (
            self.hot.slice(self.versions, col(_POSITION))
            .where((col(LAST_SLICE) > 0) & (col(SLICE) < col(LAST_SLICE)))
            .groupBy(*keys, SLICE, LAST_SLICE)
            .agg(latest.alias(match_col))
            .select(
                *keys,
                SLICE,
                latest.over(window).alias(match_col),
                end_slice.alias(LAST_SLICE),
            )
            .select(
                *keys,
                match_col,
                explode(sequence(col(SLICE) + 1, LAST_SLICE)).alias(SLICE),
            )
        )
