-- Spending features for every label, from batch rows and kept pushes.
WITH history AS (
    SELECT * FROM customer_feature_history
    UNION ALL BY NAME
    SELECT * FROM feature_pushes WHERE push_mode = 'ONLINE_AND_OFFLINE'
)
SELECT
    s.label_id,
    h.event_timestamp AS feature_timestamp,
    h.push_id,
    h.total_transactions_30d,
    if(isnan(h.total_spend_30d), NULL, h.total_spend_30d) AS total_spend_30d,
    if(isnan(h.avg_transaction_amount_30d), NULL, h.avg_transaction_amount_30d)
        AS avg_transaction_amount_30d,
    if(isnan(h.max_transaction_amount_30d), NULL, h.max_transaction_amount_30d)
        AS max_transaction_amount_30d,
    if(isnan(h.min_transaction_amount_30d), NULL, h.min_transaction_amount_30d)
        AS min_transaction_amount_30d,
    if(isnan(h.std_transaction_amount_30d), NULL, h.std_transaction_amount_30d)
        AS std_transaction_amount_30d,
    h.unique_merchants_30d,
    h.days_since_last_transaction,
    if(isnan(h.transaction_frequency_7d), NULL, h.transaction_frequency_7d)
        AS transaction_frequency_7d,
    if(isnan(h.spend_trend_7d_vs_30d), NULL, h.spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d
FROM label_events s
LEFT JOIN history h
    ON h.customer_id = s.customer_id
    AND h.event_timestamp BETWEEN s.event_timestamp - INTERVAL 1 DAY AND s.event_timestamp
QUALIFY row_number() OVER (
    PARTITION BY s.label_id
    ORDER BY h.event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
) = 1
