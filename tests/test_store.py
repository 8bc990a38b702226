"""Tests for feature definitions, retrieval and materialization, independent of the shop registry."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from larder import (
    DefinitionError,
    Entity,
    FeatureService,
    FeatureSource,
    FeatureStore,
    FeatureView,
    OnDemandView,
    Registry,
    SchemaError,
)
from larder.functions.times import DAY
from larder.monitoring.catalog import describe_features, search
from larder.schemas import DOUBLE, LONG, STRING, schema
from tests.support import at, table, collect_sorted_tuples

COURIER = Entity("courier", ("courier_id",), LONG)
SHIFTS = FeatureSource("shifts", (COURIER,), event_time="ended", created_time="logged")
PACE = FeatureView("pace", SHIFTS, schema(speed=DOUBLE), ttl=DAY)
TOTALS = FeatureView("totals", SHIFTS, schema(trips=LONG))
NOTES = FeatureView("notes", SHIFTS, schema(remark=STRING), online=False)
ETA = OnDemandView(
    "eta",
    PACE.refs(),
    request=schema(distance=DOUBLE),
    schema=schema(hours=DOUBLE),
    transform=lambda inputs: {"hours": inputs["distance"] / inputs["speed"]},
)
REGISTRY = Registry(
    [PACE, TOTALS, NOTES, ETA], [FeatureService("dispatch", ["totals", "eta"])]
)

JANUARY = at("2024-01-01")
FEBRUARY = at("2024-02-01")
MARCH = at("2024-03-01")
HISTORY_ROWS = [
    (1, JANUARY, JANUARY, 10.0, 1200, "a"),
    (1, FEBRUARY, FEBRUARY, 20.0, 1500, "b"),
    (1, MARCH, MARCH, 40.0, 1800, "c"),
    (2, JANUARY, JANUARY, 5.0, 3000, "d"),
    (2, FEBRUARY, FEBRUARY, float("nan"), 3200, "e"),
]


@pytest.fixture
def store(spark, tmp_path):
    store = FeatureStore(spark, REGISTRY, tmp_path)
    offline_table = store.offline(SHIFTS)
    offline_table.replace_dates(table(spark, offline_table.schema, HISTORY_ROWS))
    return store


def create_spine_df(spark, event_time):
    rows = [(courier_id, event_time, 80) for courier_id in (1, 2, 3)]
    return table(spark, "courier_id int, event_timestamp timestamp, distance int", rows)


def read_online_trips(store):
    return collect_sorted_tuples(store.online(SHIFTS).read(), "courier_id", "trips")


def test_materializing_older_range_does_not_overwrite_newer_rows(store):
    store.materialize(SHIFTS, JANUARY, FEBRUARY)
    assert read_online_trips(store) == [(1, 1500), (2, 3200)]
    store.materialize(SHIFTS, MARCH, MARCH)
    store.materialize(SHIFTS, JANUARY, JANUARY)
    assert read_online_trips(store) == [(1, 1800), (2, 3200)]


def test_recomputed_row_overwrites_online_row(spark, store):
    store.materialize(SHIFTS, MARCH, MARCH)
    offline_table = store.offline(SHIFTS)
    offline_table.replace_snapshot(
        table(spark, offline_table.schema, [(1, MARCH, MARCH, 40.0, 1750)]), MARCH
    )
    store.materialize(SHIFTS, MARCH, MARCH)
    assert read_online_trips(store) == [(1, 1750)]


def test_catalog_counts_valid_values_and_supports_tag_search(store):
    tagged_view = replace(
        TOTALS, tags={"team": "Fleet", "owner": "analytics", "tier": "standard"}
    )
    histories = {SHIFTS: store.offline(SHIFTS).read()}
    catalog_df = describe_features(
        REGISTRY.with_view(tagged_view), histories, MARCH + DAY
    )
    columns = (
        "feature_name ttl_hours services fully_tagged entity_count valid_count".split()
    )
    assert collect_sorted_tuples(catalog_df, *columns) == [
        ("remark", None, "", False, 2, 2),
        ("speed", 24, "", False, 2, 1),
        ("trips", None, "dispatch", True, 2, 2),
    ]
    assert collect_sorted_tuples(
        search(catalog_df, "FLEET"), "feature_name", "last_updated"
    ) == [("trips", MARCH)]


def test_incremental_materialization_resumes_from_persisted_state(spark, store):
    store.materialize_incremental(SHIFTS, FEBRUARY)
    for end in (MARCH, MARCH, JANUARY):
        FeatureStore(spark, REGISTRY, store.root.path).materialize_incremental(
            SHIFTS, end
        )
    rows = collect_sorted_tuples(
        store.online(SHIFTS).read(), "trips", "materialized_at"
    )
    assert rows == [(1800, MARCH), (3200, FEBRUARY)]


@pytest.mark.parametrize(
    "now, hours", [(FEBRUARY + DAY, 4.0), (FEBRUARY + 2 * DAY, None)]
)
def test_online_and_historical_features_match_and_exclude_on_demand_inputs(
    spark, store, now, hours
):
    store.materialize(SHIFTS, None, now)
    historical_df = store.historical_features(create_spine_df(spark, now), "dispatch")
    online_df = store.online_features(create_spine_df(spark, now), "dispatch", now)
    assert historical_df.columns == [
        "courier_id",
        "event_timestamp",
        "distance",
        "trips",
        "hours",
    ]
    expected = [
        (1, now, 80, 1500, hours),
        (2, now, 80, 3200, None),
        (3, now, 80, None, None),
    ]
    assert (
        collect_sorted_tuples(historical_df)
        == collect_sorted_tuples(online_df)
        == expected
    )


def test_spine_timestamp_ntz_is_interpreted_as_utc(spark, store):
    spine_df = spark.sql(
        "SELECT 1 courier_id, TIMESTAMP_NTZ'2024-01-31 23:00:00' event_timestamp"
    )
    actual = collect_sorted_tuples(store.historical_features(spine_df, TOTALS.refs()))
    assert actual == [(1, at("2024-01-31 23:00"), 1200)]


def test_offline_only_views_are_not_materialized_or_served(spark, store):
    store.materialize(SHIFTS, None, MARCH)
    assert "remark" not in store.online(SHIFTS).read().columns
    with pytest.raises(DefinitionError, match="not served online: notes"):
        store.online_features(create_spine_df(spark, MARCH), NOTES.refs(), MARCH)


def test_source_schema_is_validated_against_views(store):
    history_df = store.offline(SHIFTS).read()
    with pytest.raises(SchemaError, match="lacks.*speed"):
        store.materialize(SHIFTS, None, MARCH, history_df.drop("speed"))
    with pytest.raises(SchemaError, match="trips as double"):
        store.materialize(SHIFTS, None, MARCH, history_df.withColumn("trips", lit(1.5)))


@pytest.mark.parametrize("missing", ["courier_id", "event_timestamp", "distance"])
def test_spine_requires_join_keys_timestamp_and_request_columns(spark, store, missing):
    with pytest.raises(SchemaError, match=f"the spine lacks.*{missing}"):
        store.historical_features(
            create_spine_df(spark, MARCH).drop(missing), "dispatch"
        )


@pytest.mark.parametrize(
    "features, message",
    [
        ("nobody", "unknown service"),
        (["speed"], "view:feature"),
        (["nowhere:speed"], "unknown view"),
        (["pace:trips"], "no feature"),
        (["pace:speed", "twin:speed"], "clashing feature"),
    ],
)
def test_rejects_invalid_feature_references(features, message):
    with pytest.raises(DefinitionError, match=message):
        REGISTRY.with_view(replace(PACE, name="twin")).select(features)


def get_historical_features_with_overrides(spark, store, **overrides):
    custom_store = FeatureStore(
        spark, REGISTRY.with_view(replace(ETA, **overrides)), store.root.path
    )
    return collect_sorted_tuples(
        custom_store.historical_features(create_spine_df(spark, MARCH), ETA.refs()),
        "hours",
    )


def test_pandas_transform_matches_native_transform(spark, store):
    def compute_hours(pdf):
        return pd.DataFrame({"hours": pdf["distance"] / pdf["speed"]})

    actual = get_historical_features_with_overrides(
        spark, store, transform=compute_hours, mode="pandas"
    )
    assert (
        actual
        == get_historical_features_with_overrides(spark, store)
        == [(None,), (None,), (2.0,)]
    )


@pytest.mark.parametrize(
    "output", [{}, {"hours": "soon"}, {"hours": 1.0, "minutes": 60.0}]
)
def test_native_transform_output_must_match_schema(spark, store, output):
    with pytest.raises(SchemaError, match="the output of eta"):
        get_historical_features_with_overrides(
            spark, store, transform=lambda inputs: output
        )


@pytest.mark.parametrize(
    "output, rows", [({"other": 1.0}, 9), ({"hours": "x"}, 9), ({"hours": 1.0}, 0)]
)
def test_pandas_transform_output_must_match_schema_and_row_count(
    spark, store, output, rows
):
    def build_invalid_output(pdf):
        return pd.DataFrame(output, index=pdf.index).head(rows)

    with pytest.raises((PythonException, RuntimeError), match="eta|convert"):
        get_historical_features_with_overrides(
            spark, store, transform=build_invalid_output, mode="pandas"
        )
