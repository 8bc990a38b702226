"""Incremental refresh that recomputes only the entities with new events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from larder.functions.times import as_utc, since, within
from larder.operators.joins import KeySet
from larder.operators.trailing import AggregationSpec
from larder.sources.cursor import Cursor


def refresh_changed_entities(
    events: DataFrame,
    spec: AggregationSpec,
    compute: Callable[[DataFrame, datetime | None, datetime], DataFrame],
    write: Callable[[DataFrame, datetime], None],
    cursor: Cursor,
    run_at: datetime,
    buffer: timedelta = timedelta(0),
) -> bool:
    """Write a snapshot of the entities with events since the checkpoint minus ``buffer``.

    ``compute`` receives their full history, the checkpoint and ``run_at``. It recomputes from
    scratch, so events reread in the buffer are never double-counted. The checkpoint advances only
    after ``write``, which must overwrite any output from an interrupted run. Returns whether a
    snapshot was written.
    """
    checkpoint = cursor.read()
    if checkpoint is not None and checkpoint >= as_utc(run_at):
        return False
    history_df = events.filter(within(spec.time, None, run_at))
    changed_keys = KeySet.of(
        history_df.filter(since(spec.time, checkpoint, buffer)), spec.keys
    )
    if not changed_keys:
        return False
    write(
        changed_keys.aggregate(history_df, lambda df: compute(df, checkpoint, run_at)),
        run_at,
    )
    cursor.advance(run_at)
    return True
