-- Each customer's newest row within any of the materialized ranges.
WITH newest AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-11'
        OR event_timestamp BETWEEN TIMESTAMP '2025-06-15' AND TIMESTAMP '2025-06-20'
        OR event_timestamp BETWEEN TIMESTAMP '2025-06-29' AND TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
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
    if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d,
    account_age_days,
    customer_segment,
    if(isnan(lifetime_value), NULL, lifetime_value) AS lifetime_value,
    total_orders,
    preferred_category,
    if(isnan(avg_order_value), NULL, avg_order_value) AS avg_order_value
FROM newest
