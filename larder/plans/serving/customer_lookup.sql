-- The served features of every customer in a valid customer request.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests WHERE endpoint = '/features/customer'
),
asked AS (
    SELECT
        request_id,
        unnest(range(json_array_length(body, '$.customer_ids')::BIGINT))::INT AS entity_index,
        unnest(json_extract_string(body, '$.customer_ids[*]')) AS customer_id
    FROM requests
    WHERE list_has_all(['VARCHAR'], json_type(body, '$.customer_ids[*]'))
),
customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    s.*,
    spending.total_transactions_30d,
    if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d) AS total_spend_30d,
    if(isnan(spending.avg_transaction_amount_30d), NULL, spending.avg_transaction_amount_30d)
        AS avg_transaction_amount_30d,
    spending.unique_merchants_30d,
    spending.days_since_last_transaction,
    profile.customer_segment,
    if(isnan(profile.lifetime_value), NULL, profile.lifetime_value) AS lifetime_value,
    profile.total_orders
FROM asked s
LEFT JOIN customers spending
    ON spending.customer_id = s.customer_id
    AND spending.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
LEFT JOIN customers profile
    ON profile.customer_id = s.customer_id
    AND profile.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 7 DAY
