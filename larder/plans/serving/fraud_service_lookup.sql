-- The whole fraud service for every position of a valid batch request for it.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests WHERE endpoint = '/features/batch'
),
asked AS (
    SELECT
        request_id,
        unnest(range(json_array_length(body, '$.entities.customer_id')::BIGINT))::INT
            AS entity_index,
        unnest(json_extract_string(body, '$.entities.customer_id[*]')) AS customer_id,
        unnest(json_extract_string(body, '$.entities.transaction_amount[*]'))::DOUBLE
            AS transaction_amount
    FROM requests
    WHERE json_extract_string(body, '$.feature_service') = 'fraud_detection'
        AND list_distinct(json_type(body, '$.entities.*')) = ['ARRAY']
        AND list_unique(json_array_length(body, '$.entities.*')) = 1
        AND list_has_all(
            json_keys(body, '$.entities'),
            ['customer_id', 'transaction_amount', 'merchant_category']
        )
        AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.entities.customer_id[*]'))
        AND list_has_all(
            ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
            json_type(body, '$.entities.transaction_amount[*]')
        )
        AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.entities.merchant_category[*]'))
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
        s.*,
        spending.total_transactions_30d,
        if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d) AS total_spend_30d,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS avg_transaction_amount_30d,
        if(isnan(spending.max_transaction_amount_30d), NULL,
            spending.max_transaction_amount_30d) AS max_transaction_amount_30d,
        if(isnan(spending.min_transaction_amount_30d), NULL,
            spending.min_transaction_amount_30d) AS min_transaction_amount_30d,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS std_transaction_amount_30d,
        spending.unique_merchants_30d,
        spending.days_since_last_transaction,
        if(isnan(spending.transaction_frequency_7d), NULL, spending.transaction_frequency_7d)
            AS transaction_frequency_7d,
        if(isnan(spending.spend_trend_7d_vs_30d), NULL, spending.spend_trend_7d_vs_30d)
            AS spend_trend_7d_vs_30d,
        profile.account_age_days,
        profile.customer_segment,
        if(isnan(profile.lifetime_value), NULL, profile.lifetime_value) AS lifetime_value,
        profile.total_orders,
        profile.preferred_category,
        if(isnan(profile.avg_order_value), NULL, profile.avg_order_value) AS avg_order_value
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
