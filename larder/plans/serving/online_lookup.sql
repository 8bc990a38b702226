-- Both customer views as served for every known customer.
WITH customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    s.customer_id,
    spending.total_transactions_30d,
    if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d) AS total_spend_30d,
    if(isnan(spending.avg_transaction_amount_30d), NULL, spending.avg_transaction_amount_30d)
        AS avg_transaction_amount_30d,
    if(isnan(spending.max_transaction_amount_30d), NULL, spending.max_transaction_amount_30d)
        AS max_transaction_amount_30d,
    if(isnan(spending.min_transaction_amount_30d), NULL, spending.min_transaction_amount_30d)
        AS min_transaction_amount_30d,
    if(isnan(spending.std_transaction_amount_30d), NULL, spending.std_transaction_amount_30d)
        AS std_transaction_amount_30d,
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
FROM raw_customers s
LEFT JOIN customers spending
    ON spending.customer_id = s.customer_id
    AND spending.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
LEFT JOIN customers profile
    ON profile.customer_id = s.customer_id
    AND profile.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 7 DAY
