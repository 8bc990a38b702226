-- Each valid fraud request's risk signals from the push that was current at its time.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests WHERE endpoint = '/features/fraud'
),
asked AS (
    SELECT
        request_id,
        requested_at,
        json_extract_string(body, '$.customer_id') AS customer_id,
        try_cast(json_extract_string(body, '$.transaction_amount') AS DOUBLE) AS transaction_amount,
        json_extract_string(body, '$.merchant_category') AS merchant_category
    FROM requests
    WHERE json_type(body, '$.customer_id') = 'VARCHAR'
        AND json_type(body, '$.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(body, '$.merchant_category') = 'VARCHAR'
),
served AS (
    SELECT
        s.*,
        push_id,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
            AS avg_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
            AS std_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
            AS max_transaction_amount_30d
    FROM asked s
    LEFT JOIN feature_pushes p
        ON p.customer_id = s.customer_id
        AND event_timestamp BETWEEN requested_at - INTERVAL 1 DAY AND requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
    ) = 1
)
SELECT
    request_id,
    customer_id,
    transaction_amount,
    push_id,
    (transaction_amount - avg_transaction_amount_30d)
        / if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d)
        AS transaction_amount_zscore,
    coalesce(transaction_amount > avg_transaction_amount_30d
        + 2 * if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d), false)::BIGINT
        AS is_high_value_transaction,
    transaction_amount / if(avg_transaction_amount_30d < 0.01, 0.01, avg_transaction_amount_30d)
        AS amount_to_avg_ratio,
    coalesce(transaction_amount > max_transaction_amount_30d, false)::BIGINT
        AS is_above_spend_pattern
FROM served
