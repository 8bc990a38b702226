"""Numeric encoding of retrieved features, shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from larder.functions.numbers import fill_null
from larder.operators.joins import salted_join
from larder.operators.ranks import index_distinct_values
from larder.session import truncate_lineage

UNKNOWN = "unknown"


@dataclass(frozen=True)
class ModelInputs:
    """Numeric features, with nulls imputed as 0, and one index-encoded categorical feature."""

    numbers: tuple[str, ...]
    category: str

    @property
    def encoded(self) -> str:
        """The name of the encoded category column."""
        return f"{self.category}_encoded"

    @property
    def names(self) -> list[str]:
        """The column names of the feature matrix."""
        return [*self.numbers, self.encoded]

    def numbering(self, df: DataFrame, *, reserve_unknown: bool = False) -> DataFrame:
        """Index the categories of ``df`` in code point order, treating null as 'unknown'.

        Set ``reserve_unknown`` if the index will be applied to other data. The result is
        materialized, so Spark knows its size and broadcasts it only if it is small.
        """
        categories_df = df.select(
            fill_null(self.category, UNKNOWN).alias(self.category)
        )
        if reserve_unknown:
            categories_df = categories_df.union(
                df.sparkSession.sql(f"SELECT '{UNKNOWN}'")
            )
        return truncate_lineage(
            index_distinct_values(categories_df, self.category, self.encoded)
        )

    def matrix(self, df: DataFrame, category_index_df: DataFrame) -> DataFrame:
        """Encode the input features of ``df`` as numbers. Unseen categories map to 'unknown'."""
        imputed_cols = {
            name: fill_null(col(name).cast("double")) for name in self.numbers
        }
        unknown_index = (
            category_index_df.filter(col(self.category) == UNKNOWN)
            .select(self.encoded)
            .scalar()
        )
        return (
            salted_join(df, category_index_df, [self.category])
            .withColumns(
                {**imputed_cols, self.encoded: coalesce(self.encoded, unknown_index)}
            )
            .drop(self.category)
        )
