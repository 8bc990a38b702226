-- The served features and risk signals of every valid fraud request.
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
customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
served AS (
    SELECT
        s.* EXCLUDE (requested_at),
        spending.total_transactions_30d,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS avg_transaction_amount_30d,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS std_transaction_amount_30d,
        if(isnan(spending.max_transaction_amount_30d), NULL,
            spending.max_transaction_amount_30d) AS max_transaction_amount_30d,
        profile.customer_segment
    FROM asked s
    LEFT JOIN customers spending
        ON spending.customer_id = s.customer_id
        AND spending.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
    LEFT JOIN customers profile
        ON profile.customer_id = s.customer_id
        AND profile.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 7 DAY
)
SELECT
    *,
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
