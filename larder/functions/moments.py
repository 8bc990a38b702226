"""Summary statistics of a numeric column that can be merged without rescanning the rows."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from larder.functions.numbers import clip_lower, fill_null


def _apply_window(frame: WindowSpec | None, aggregate: Column) -> Column:
    return aggregate if frame is None else aggregate.over(frame)


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, sum, min, max and sum of squared deviations (``m2``) of the non-null values.

    Stores ``m2`` instead of the sum of squares because ``sum(x * x) - sum(x) ** 2 / n`` suffers
    from catastrophic cancellation when the values are large and close together.
    """

    count: Column
    sum: Column
    min: Column
    max: Column
    m2: Column

    @classmethod
    def of(cls, value: Column, frame: WindowSpec | None = None) -> Moments:
        """Aggregate raw values over a group or a window ``frame``."""
        agg_funcs = F.count, F.sum, F.min, F.max, var_pop
        count, total, minimum, maximum, variance = (
            _apply_window(frame, f(value)) for f in agg_funcs
        )
        return cls(count, total, minimum, maximum, variance * count)

    @classmethod
    def read(cls, prefix: str) -> Moments:
        """Rebuild a summary from the columns produced by ``named(prefix)``."""
        return cls(*map(col, cls.names(prefix)))

    @classmethod
    def names(cls, prefix: str) -> list[str]:
        """Return the column names of a stored summary."""
        return [f"{prefix}_{field.name}" for field in fields(cls)]

    def named(self, prefix: str) -> list[Column]:
        """Return the statistics as flat columns so that Spark can prune unused ones."""
        return [
            stat.alias(name)
            for stat, name in zip(vars(self).values(), self.names(prefix))
        ]

    def only(self, condition: Column) -> Moments:
        """Keep the statistics where ``condition`` is true and set them to null otherwise."""
        return Moments(*(when(condition, stat) for stat in vars(self).values()))

    def merged(self, frame: WindowSpec | None = None) -> Moments:
        """Merge partial summaries over a group or a window ``frame``."""
        over = partial(_apply_window, frame)
        count = over(F.sum(self.count))
        total = over(F.sum(self.sum))
        means = self.mean
        # The between-group sum of squares, sum(n_i * (mean_i - mean) ** 2), needs a weighted
        # variance, which Spark lacks. Derive it from two numerically stable covariances instead.
        between_m2 = over(F.count(means)) * (
            over(covar_pop(self.sum, means))
            - try_divide(total, count) * over(covar_pop(self.count, means))
        )
        return Moments(
            fill_null(count),
            total,
            over(F.min(self.min)),
            over(F.max(self.max)),
            over(F.sum(self.m2)) + clip_lower(between_m2, 0.0),
        )

    def __add__(self, other: Moments) -> Moments:
        """Combine two summaries in the same row that cover disjoint sets of values."""
        count = fill_null(self.count) + fill_null(other.count)
        weight = try_divide(self.count, count) * other.count
        between_m2 = F.pow(self.mean - other.mean, 2) * weight
        return Moments(
            count,
            coalesce(self.sum + other.sum, self.sum, other.sum),
            least(self.min, other.min),
            greatest(self.max, other.max),
            fill_null(self.m2) + fill_null(other.m2) + fill_null(between_m2),
        )

    @property
    def mean(self) -> Column:
        """The mean, or null if there are no values."""
        return try_divide(self.sum, self.count)

    @property
    def std(self) -> Column:
        """The sample standard deviation, or null if there are fewer than two values."""
        return when(self.count > 1, sqrt(self.m2 / (self.count - 1)))
