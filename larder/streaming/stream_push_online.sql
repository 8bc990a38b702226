-- Each customer's newest row among the history and all pushes.
WITH offered AS (
    SELECT * FROM customer_feature_history UNION ALL BY NAME SELECT * FROM feature_pushes
),
newest AS (
    SELECT * FROM offered
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
    ) = 1
)
SELECT
    customer_id,
    event_timestamp,
    created_timestamp,
    push_id,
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
FROM newest
