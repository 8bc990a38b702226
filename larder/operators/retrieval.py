"""Feature retrieval through point-in-time joins and online lookups.

Both paths fetch one row per source and share the code that applies each view's TTL and computes
on-demand features, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from larder.definitions import (
    Feature,
    FeatureSource,
    OnDemandView,
    FeatureSelection,
    longest_ttl,
)
from larder.errors import DefinitionError
from larder.functions.times import Time, not_expired, within
from larder.operators.as_of import History, HistoryRows, as_of_join
from larder.operators.joins import prefilter_by_keys, salted_join
from larder.operators.latest import latest_per_key
from larder.operators.on_demand import apply_on_demand
from larder.schemas import TIMESTAMP, conform_to_schema, extend

# Maps output column names to columns of the matched source rows, such as their event time.
Provenance = Mapping[str, tuple[FeatureSource, str]]


def point_in_time_features(
    spine_df: DataFrame,
    selection: FeatureSelection,
    histories: Mapping[FeatureSource, HistoryRows],
    *,
    time: str = "event_timestamp",
    known_only: bool = False,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Join the selected features to every spine row as of its ``time`` column.

    With ``known_only``, feature rows written after that time are also excluded, so the result
    matches what an online lookup could have served.
    """
    spine_df = _conform_spine(
        spine_df, selection, extend(selection.request_schema, **{time: TIMESTAMP})
    )

    def build_history(source: FeatureSource, features: Sequence[Feature]) -> History:
        def read_history(start: datetime | None, end: datetime | None) -> DataFrame:
            df_or_reader = histories[source]
            history_df = (
                df_or_reader
                if isinstance(df_or_reader, DataFrame)
                else df_or_reader(start, end)
            )
            return _conform_feature_table(history_df, source, features)

        max_age = longest_ttl(view for view, _ in features)
        created_time_col = source.created_time if known_only else None
        return History(
            read_history,
            source.keys,
            _match_column_name(source),
            source.order,
            max_age,
            created_time_col,
        )

    joined_df = as_of_join(
        spine_df, *starmap(build_history, selection.by_source.items()), time=time
    )
    return _project(joined_df, spine_df.columns, selection, time, provenance or {})


def lookup_features(
    entities_df: DataFrame,
    selection: FeatureSelection,
    online_tables: Mapping[FeatureSource, DataFrame],
    as_of: datetime,
    *,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Join the selected features to every entity row from online tables with one row per key.

    Features are null for unknown keys and for rows that have expired at ``as_of`` or are dated
    after it. ``entities_df`` may be a streaming DataFrame.
    """
    entities_df = _conform_spine(entities_df, selection, selection.request_schema)
    joined_df = entities_df
    for source, features in selection.by_source.items():
        offline_only = sorted({view.name for view, _ in features if not view.online})
        if offline_only:
            raise DefinitionError(f"not served online: {', '.join(offline_only)}")
        online_df = _conform_feature_table(online_tables[source], source, features)
        values = struct(
            *(name for name in online_df.columns if name not in source.keys)
        )
        max_age = longest_ttl(view for view, _ in features)
        min_event_time = None if max_age is None else as_of - max_age
        valid_df = online_df.filter(within(source.event_time, min_event_time, as_of))
        prefiltered_df = prefilter_by_keys(valid_df, entities_df, source.keys)
        lookup_df = prefiltered_df.select(
            *source.keys, values.alias(_match_column_name(source))
        )
        joined_df = salted_join(
            joined_df, lookup_df, source.keys, spread_like=entities_df
        )
    return _project(joined_df, entities_df.columns, selection, as_of, provenance or {})


def get_latest_rows(
    history_df: DataFrame,
    source: FeatureSource,
    as_of: datetime,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return the latest row per entity at ``as_of``, matching an up-to-date online table."""
    in_range = within(
        source.event_time, None if max_age is None else as_of - max_age, as_of
    )
    return latest_per_key(history_df.filter(in_range), source.keys, source.order)


def _match_column_name(source_or_view: FeatureSource | OnDemandView) -> str:
    kind = "computed" if isinstance(source_or_view, OnDemandView) else "stored"
    return f"_{kind}_{source_or_view.name}"


def _conform_spine(
    df: DataFrame, selection: FeatureSelection, required_schema: StructType
) -> DataFrame:
    conflicting_cols = [name for name in selection.names if name in df.columns]
    if conflicting_cols:
        raise DefinitionError(
            f"the spine already has the column(s) {', '.join(conflicting_cols)}"
        )
    return conform_to_schema(df, required_schema, "the spine", keep_others=True)


def _conform_feature_table(
    df: DataFrame, source: FeatureSource, features: Sequence[Feature]
) -> DataFrame:
    feature_fields = {name: view.schema[name] for view, name in features}
    expected_schema = StructType([*source.schema_with([]), *feature_fields.values()])
    return conform_to_schema(df, expected_schema, source.name)


def _project(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    selection: FeatureSelection,
    as_of: Time,
    provenance: Provenance,
) -> DataFrame:
    def get_feature_value(feature: Feature) -> Column:
        view = feature.view
        if isinstance(view, OnDemandView):
            return col(_match_column_name(view))[feature.name]
        matched_row = col(_match_column_name(view.source))
        return when(within_ttl[view], matched_row[feature.name])

    stored_views = {
        view for features in selection.by_source.values() for view, _ in features
    }
    within_ttl = {
        view: not_expired(
            col(_match_column_name(view.source))[view.source.event_time],
            as_of,
            view.ttl,
        )
        for view in stored_views
    }
    for view, stored_features in selection.on_demand.items():
        inputs = {
            feature.name: get_feature_value(feature) for feature in stored_features
        }
        inputs |= {name: col(name) for name in view.request.names}
        df = apply_on_demand(df, view, inputs, _match_column_name(view))
    return df.select(
        *passthrough_cols,
        *(
            col(_match_column_name(source))[source_col].alias(name)
            for name, (source, source_col) in provenance.items()
        ),
        *(
            get_feature_value(feature).alias(feature.name)
            for feature in selection.features
        ),
    )
