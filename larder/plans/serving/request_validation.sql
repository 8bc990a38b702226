-- Every request's verdict.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests
),
shapes AS (
    SELECT
        *,
        CASE endpoint
            WHEN '/features/customer' THEN json_array_length(body, '$.customer_ids')
            WHEN '/features/product' THEN json_array_length(body, '$.product_ids')
            WHEN '/features/fraud' THEN 1
            ELSE json_array_length(body, '$.entities.*')[1]
        END AS entity_count,
        CASE endpoint
            WHEN '/features/customer' THEN entity_count > 0
                AND list_has_all(['VARCHAR'], json_type(body, '$.customer_ids[*]'))
            WHEN '/features/product' THEN entity_count > 0
                AND list_has_all(['VARCHAR'], json_type(body, '$.product_ids[*]'))
            WHEN '/features/fraud' THEN json_type(body, '$.customer_id') = 'VARCHAR'
                AND json_type(body, '$.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(body, '$.merchant_category') = 'VARCHAR'
            ELSE json_type(body, '$.feature_service') = 'VARCHAR'
                AND json_type(body, '$.entities') = 'OBJECT'
                AND list_has_all(['ARRAY'], json_type(body, '$.entities.*'))
        END AS fields_fit
    FROM requests
),
judged AS (
    SELECT
        request_id,
        entity_count,
        CASE
            WHEN endpoint NOT IN (
                '/features/customer', '/features/product', '/features/fraud', '/features/batch'
            ) THEN 'unknown_endpoint'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN fields_fit IS NOT TRUE THEN 'bad_fields'
            WHEN endpoint <> '/features/batch' THEN 'ok'
            WHEN list_unique(json_array_length(body, '$.entities.*')) <> 1 THEN 'uneven_lists'
            WHEN json_extract_string(body, '$.feature_service')
                NOT IN ('fraud_detection', 'recommendation_engine') THEN 'unknown_service'
            ELSE 'ok'
        END AS verdict
    FROM shapes
)
SELECT request_id, verdict, if(verdict = 'ok', entity_count, NULL)::INT AS num_entities
FROM judged
