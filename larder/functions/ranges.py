"""Helpers for multi-range predicates that support Parquet page skipping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int = 64
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``max_ranges``, preserving only the widest gaps."""
    ordered = sorted(ranges)
    by_gap = sorted(
        range(1, len(ordered)), key=lambda i: ordered[i - 1][1] - ordered[i][0]
    )
    boundaries = sorted({0, *by_gap[: max_ranges - 1], len(ordered)})
    return [
        (ordered[start][0], ordered[stop - 1][1])
        for start, stop in pairwise(boundaries)
    ]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])
