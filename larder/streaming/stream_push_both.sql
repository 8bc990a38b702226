-- The pushes that each store ends up with.
WITH pushes AS (
    SELECT DISTINCT * FROM feature_pushes
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
newest AS (
    SELECT * FROM pushes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
    ) = 1
),
stores AS (
    SELECT 'offline' AS store_name, * FROM pushes WHERE push_mode = 'ONLINE_AND_OFFLINE'
    UNION ALL
    SELECT 'online', * FROM newest
)
SELECT
    store_name,
    push_id,
    customer_id,
    event_timestamp,
    created_timestamp,
    total_transactions_30d,
    if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
    if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
        AS avg_transaction_amount_30d,
    if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
        AS max_transaction_amount_30d,
    if(isnan(min_transaction_amount_30d), NULL, min_transaction_amount_30d)
        AS min_transaction_amount_30d,
    if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
        AS std_transaction_amount_30d,
    unique_merchants_30d,
    days_since_last_transaction,
    if(isnan(transaction_frequency_7d), NULL, transaction_frequency_7d) AS transaction_frequency_7d,
    if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d
FROM stores
