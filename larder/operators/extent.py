"""Row count and time range statistics for a table, used to prune the tables joined to it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from larder.functions.times import epoch_micros, from_micros, micros

# Both bounds are inclusive; None means unbounded.
TimeRange = tuple[datetime | None, datetime | None]

_EMPTY_TIME_RANGE = from_micros(1), from_micros(0)


@dataclass(frozen=True)
class TimeExtent:
    """A row count with min and max timestamps in epoch microseconds (None if there are none)."""

    row_count: int
    first: int | None
    last: int | None

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> TimeExtent:
        """Compute the extent of ``df`` in one pass over ``time_col``."""
        ts_micros = epoch_micros(time_col)
        return cls(*df.agg(count(lit(1)), F.min(ts_micros), F.max(ts_micros)).first())

    def looking_back(self, duration: timedelta | None) -> TimeRange:
        """Return the range with its start moved back by ``duration``, or unbounded if None."""
        if self.first is None:
            return _EMPTY_TIME_RANGE
        start = None if duration is None else from_micros(self.first - micros(duration))
        return start, from_micros(self.last)

    def looking_ahead(self, duration: timedelta | None) -> TimeRange:
        """Return the range with its end moved forward by ``duration``, or unbounded if None."""
        if self.first is None:
            return _EMPTY_TIME_RANGE
        end = None if duration is None else from_micros(self.last + micros(duration))
        return from_micros(self.first), end
