"""Test JSON request validation, parsing and responses. All payloads are synthetic."""

import json
import random

from larder.operators.requests import (
    validate_requests,
    explode_entities,
    filter_invalid_requests,
    parse_requests,
)
from larder.plans.serving.lookups import lookup_responses, request_validation
from larder.plans.serving.usage import feature_catalog, feature_usage
from larder.shop import AS_OF
from larder.shop.endpoints import BATCH_SERVICES, PAYLOADS, batch_endpoint
from larder.shop.tables import HISTORIES, REQUESTS
from larder.shop.views import PRODUCT_HISTORY, REGISTRY
from larder.store import FeatureStore
from tests.support import (
    at,
    append_input_file,
    run_duckdb_query,
    table,
    collect_sorted_tuples,
)

FRAUD_REQUEST_TEMPLATE = (
    '{"customer_id": "C1", "merchant_category": "food", "transaction_amount": %s}'
)
BATCH_REQUEST_TEMPLATE = '{"feature_service": %s, "entities": %s}'
SERVICE_NAME_JSON = '"fraud_detection"'

CASES = [
    ("Customer", '{"customer_ids": ["a"]}', "unknown_endpoint", None),
    (
        "customer",
        ' {"extra": {"x": 1, "x": 2},\n"customer\\u005fids": ["a", ""]} ',
        "ok",
        2,
    ),
    ("customer", '{"customer_ids": 1, "customer_ids": ["a"]}', "ok", 1),
    ("customer", '{"customer_ids": ["a"], "customer_ids": 1}', "bad_fields", None),
    *(
        ("customer", payload, "bad_json", None)
        for payload in [
            None,
            "",
            "null",
            '"{}"',
            '[{"customer_ids": ["a"]}]',
            '{"customer_ids": ["a"]',
            '{"customer_ids": ["a"]} x',
            '{"customer_ids": ["a"]}]',
            '{"customer_ids": ["a"]}, {}',
            '{"customer_ids": ["a",]}',
            "{'customer_ids': ['a']}",
        ]
    ),
    *(
        ("product", f'{{"product_ids": {ids}}}', "bad_fields", None)
        for ids in [
            "null",
            "[]",
            '"a"',
            "[1]",
            '["a", 1]',
            '["a", null]',
            '[["a"]]',
            '"[\\"a\\"]"',
        ]
    ),
    ("product", '{"PRODUCT_IDS": ["a"]}', "bad_fields", None),
    *(
        ("fraud", FRAUD_REQUEST_TEMPLATE % number, "ok", 1)
        for number in ["0", "-1.50", "1E+3", "9" * 45]
    ),
    *(
        ("fraud", FRAUD_REQUEST_TEMPLATE % non_numeric, "bad_fields", None)
        for non_numeric in ['"5"', "true", "null", "[5]"]
    ),
    *(
        ("fraud", FRAUD_REQUEST_TEMPLATE % malformed, "bad_json", None)
        for malformed in ["NaN", "01", "+1"]
    ),
    (
        "batch",
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, '{"a": [1, null], "b": [{}, []]}'),
        "ok",
        2,
    ),
    (
        "batch",
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, '{"a": 1, "a": []}'),
        "ok",
        0,
    ),
    (
        "batch",
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, '{"a": [1], "b": null}'),
        "bad_fields",
        None,
    ),
    ("batch", BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, "[]"), "bad_fields", None),
    ("batch", BATCH_REQUEST_TEMPLATE % ("7", "{}"), "bad_fields", None),
    ("batch", BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, "{}"), "uneven_lists", None),
    (
        "batch",
        BATCH_REQUEST_TEMPLATE % ('"other"', '{"a": [1], "b": []}'),
        "uneven_lists",
        None,
    ),
    (
        "batch",
        BATCH_REQUEST_TEMPLATE % ('"other"', '{"a": [1]}'),
        "unknown_service",
        None,
    ),
]


def make_request_rows(cases):
    return [
        (i, AS_OF, f"/features/{path}", payload)
        for i, (path, payload, *_) in enumerate(cases)
    ]


def test_validate_requests_returns_expected_verdicts(spark):
    validated_df = validate_requests(
        table(spark, REQUESTS.schema, make_request_rows(CASES)), PAYLOADS
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    actual = collect_sorted_tuples(
        validated_df, "request_id", "verdict", "num_entities"
    )
    assert [(*CASES[i][:2], *rest) for i, *rest in actual] == CASES


def validate_request_in_python(path, payload):
    try:
        # int() rejects NaN and Infinity, which are not valid JSON.
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"

    def has_type(name, *types):
        return type(fields.get(name)) in types

    if path == "fraud":
        has_string_fields = has_type("customer_id", str) and has_type(
            "merchant_category", str
        )
        return (
            "ok"
            if has_string_fields and has_type("transaction_amount", int, float)
            else "bad_fields"
        )
    if path != "batch":
        ids_field = f"{path}_ids"
        return (
            "ok"
            if has_type(ids_field, list) and set(map(type, fields[ids_field])) == {str}
            else "bad_fields"
        )
    if not (has_type("feature_service", str) and has_type("entities", dict)):
        return "bad_fields"
    entity_lists = fields["entities"].values()
    if not set(map(type, entity_lists)) <= {list}:
        return "bad_fields"
    if len(set(map(len, entity_lists))) != 1:
        return "uneven_lists"
    return "ok" if fields["feature_service"] in BATCH_SERVICES else "unknown_service"


def test_validation_matches_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(12)
    tokens = [
        *'{}[]",:\\ \n\t\f\0\ufeff.-e01é😀',
        "",
        "null",
        "1e999",
        '"x"',
        "\\ud800",
        "/**/",
    ]
    seed_cases = [(path, payload) for path, payload, *_ in CASES[1:] if payload]
    cases = []
    for path, payload in rng.choices(seed_cases, k=20_000):
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(payload))
            payload = (
                payload[:start]
                + rng.choice(tokens)
                + payload[start + rng.choice([0, 0, 1, 3]) :]
            )
        cases.append((path, payload))
    validated_df = validate_requests(
        table(spark, REQUESTS.schema, make_request_rows(cases)), PAYLOADS
    )
    actual = collect_sorted_tuples(validated_df, "request_id", "verdict")
    assert [
        (cases[i], verdict)
        for i, verdict in actual
        if verdict != validate_request_in_python(*cases[i])
    ] == []


def test_invalid_requests_are_quarantined_with_payload(spark, tmp_path):
    append_input_file(tmp_path, REQUESTS, make_request_rows(CASES))
    request_validation(spark, str(tmp_path), store_dir=tmp_path / "store")
    quarantined_df = (
        FeatureStore(spark, REGISTRY, tmp_path / "store").quarantine("requests").read()
    )
    expected = [(i, *case[1:3]) for i, case in enumerate(CASES) if case[2] != "ok"]
    assert (
        collect_sorted_tuples(quarantined_df, "request_id", "payload", "verdict")
        == expected
    )


def test_batch_entities_are_zipped_by_position_and_require_request_fields(spark):
    entities_template = '{"customer_id": ["a", null], "transaction_amount": %s, "merchant_category":["x","y"]}'
    payloads = [
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, entities_template % "[1, 2.5e0]"),
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, entities_template % '[1, "2"]'),
        BATCH_REQUEST_TEMPLATE % (SERVICE_NAME_JSON, '{"customer_id": ["a"]}'),
        BATCH_REQUEST_TEMPLATE
        % ('"recommendation_engine"', entities_template % "[1, 2]"),
    ]
    requests = table(
        spark,
        REQUESTS.schema,
        make_request_rows(("batch", payload) for payload in payloads),
    )
    endpoint = batch_endpoint("fraud_detection")
    parsed_df = parse_requests(
        requests.drop("requested_at"), endpoint.path, endpoint.payload
    )
    assert collect_sorted_tuples(explode_entities(parsed_df)) == [
        (0, 0, "a", 1.0, "x"),
        (0, 1, None, 2.5, "y"),
    ]
    invalid_requests = collect_sorted_tuples(
        filter_invalid_requests(parsed_df), "request_id", "verdict"
    )
    assert invalid_requests == [(1, "bad_fields"), (2, "bad_fields")]


def test_usage_counts_only_requests_that_read_the_feature(spark, tmp_path):
    entities_json = '{"customer_id": ["a", "b", "c"], "product_id": ["x", "y", null]}'
    cases = [
        ("customer", '{"customer_ids": ["a", "a"]}'),
        ("customer", "{}"),
        ("fraud", FRAUD_REQUEST_TEMPLATE % 1),
        ("batch", BATCH_REQUEST_TEMPLATE % ('"recommendation_engine"', entities_json)),
    ]
    append_input_file(tmp_path, REQUESTS, make_request_rows(cases))
    usage = {
        name: counts
        for _, name, *counts in collect_sorted_tuples(
            feature_usage(spark, str(tmp_path))
        )
    }
    assert len(usage) == sum(len(view.schema) for view in REGISTRY.views.values())
    assert usage["customer_segment"] == [3, 3, 6]
    assert usage["total_spend_30d"] == [2, 1, 2]
    assert usage["amount_to_avg_ratio"] == [1, 1, 1]
    assert usage["embedding"] == [0, 0, 0]


def test_feature_catalog_matches_sql_on_dirty_data(spark, rough_dir):
    sql = """
        SELECT count(*) AS entities, count_if(event_timestamp >= '2025-06-30' AND NOT isnan(price))
        FROM (
            SELECT DISTINCT ON (product_id) * FROM product_feature_history
            WHERE event_timestamp <= '2025-07-01'
            ORDER BY event_timestamp DESC, created_timestamp DESC
        )
    """
    [expected] = run_duckdb_query(sql, rough_dir).to_pylist()
    catalog = feature_catalog(spark, rough_dir, keyword="merchandising")
    actual = collect_sorted_tuples(
        catalog, "feature_name", "entity_count", "valid_count"
    )
    assert len(actual) == 8
    assert ("price", *expected.values()) in actual


def test_responses_preserve_order_duplicates_nulls_and_special_characters(
    spark, tmp_path
):
    name = 'a "quoted"\n雑貨 %s \\'
    timestamps = {"event_timestamp": AS_OF, "created_timestamp": AS_OF}
    history = [
        {"product_id": "P1", **timestamps, "product_name": name, "price": float("nan")},
        {
            "product_id": "P2",
            **timestamps,
            "event_timestamp": at("2025-06-01"),
            "price": 2.0,
        },
    ]
    ids = ["P2", "P1", "unknown"] * 5
    append_input_file(tmp_path, HISTORIES[PRODUCT_HISTORY], history)
    append_input_file(
        tmp_path,
        REQUESTS,
        make_request_rows([("product", json.dumps({"product_ids": ids}))]),
    )

    [(_, count, response)] = collect_sorted_tuples(
        lookup_responses(spark, str(tmp_path))
    )
    feature_names = "product_name category price avg_rating total_reviews stock_level price_percentile"
    null_features = dict.fromkeys(feature_names.split())
    features = [
        {**null_features, "product_id": key, "product_name": {"P1": name}.get(key)}
        for key in ids
    ]
    metadata = {"num_entities": 15, "feature_view": "product_catalog_features"}
    assert (count, json.loads(response)) == (
        15,
        {"features": features, "metadata": metadata},
    )
