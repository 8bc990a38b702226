"""Table profiling: row count, time range and key samples from one column-pruned scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, min_by, when

from larder.functions.numbers import fill_null
from larder.functions.times import epoch_micros
from larder.operators.extent import TimeExtent
from larder.operators.joins import estimated_bytes
from larder.operators.skew import SAMPLES_PER_SLICE, group_hash, salt, slice_count

# Position for null timestamps. Sorts before any real timestamp, even when positions are doubled.
NULL_TIME_SENTINEL = -(2**61)
# Conservative on-disk row size, so that enough rows are sampled even from wide tables.
_LARGE_ROW_BYTES = 4096
# Spark can overestimate a join's size by any factor, so always sample at least this fraction.
_MIN_SAMPLE_FRACTION = 0.003


@dataclass(frozen=True, eq=False)
class TableProfile:
    """A table's ``extent`` and one sample per key set, in the format ``HotGroups`` expects."""

    extent: TimeExtent
    samples: list[pd.DataFrame]

    @classmethod
    def of(
        cls, df: DataFrame, time_col: str, key_sets: Sequence[Sequence[str]]
    ) -> TableProfile:
        """Profile ``df``, sampling one row from each of a bounded number of random buckets."""
        n_buckets = SAMPLES_PER_SLICE * slice_count(df.sparkSession)
        target_fraction = 4 * n_buckets * _LARGE_ROW_BYTES / max(estimated_bytes(df), 1)
        fraction = min(max(target_fraction, _MIN_SAMPLE_FRACTION), 1.0)
        ts_micros = epoch_micros(time_col)
        rand = col("_draw")
        is_sampled = rand < fraction
        group_hashes = {
            f"group_{i}": group_hash(keys) for i, keys in enumerate(key_sets)
        }
        columns = {
            "position": fill_null(ts_micros, NULL_TIME_SENTINEL),
            "salt": col("_salt"),
            **group_hashes,
        }
        stats = (
            df.select(*{time_col}.union(*key_sets))
            .withColumns({"_draw": F.rand(seed=0), "_salt": salt()})
            .groupBy(when(is_sampled, floor(rand / fraction * n_buckets)))
            .agg(
                count("*").alias("rows"),
                F.min(ts_micros).alias("first"),
                F.max(ts_micros).alias("last"),
                *(
                    min_by(when(is_sampled, v), rand).alias(name)
                    for name, v in columns.items()
                ),
            )
            .toArrow()
        )
        row_count = pc.sum(stats["rows"]).as_py() or 0
        first = pc.min(stats["first"]).as_py()
        last = pc.max(stats["last"]).as_py()
        extent = TimeExtent(row_count, first, last)
        sample = stats.select(list(columns)).drop_null().to_pandas()
        sample["weight"] = row_count / max(len(sample), 1)
        base_sample = sample[["position", "salt", "weight"]]
        return cls(
            extent, [base_sample.assign(group=sample[name]) for name in group_hashes]
        )
