-- Per feature, how the offline and the online store disagree about the known customers.
WITH stores AS (
    SELECT *, unnest(['offline', 'online']) AS side FROM customer_feature_history
    UNION ALL BY NAME
    SELECT *, 'online' AS side FROM feature_pushes
    UNION ALL BY NAME
    SELECT *, 'offline' AS side FROM feature_pushes WHERE push_mode = 'ONLINE_AND_OFFLINE'
),
newest AS (
    SELECT * FROM stores
    WHERE event_timestamp BETWEEN TIMESTAMP '2025-06-30' AND TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY side, customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
    ) = 1
),
served AS (
    SELECT
        customer_id,
        side,
        total_transactions_30d::DOUBLE AS total_transactions_30d,
        if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
            AS avg_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
            AS max_transaction_amount_30d,
        if(isnan(min_transaction_amount_30d), NULL, min_transaction_amount_30d)
            AS min_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
            AS std_transaction_amount_30d,
        unique_merchants_30d::DOUBLE AS unique_merchants_30d,
        days_since_last_transaction::DOUBLE AS days_since_last_transaction,
        if(isnan(transaction_frequency_7d), NULL, transaction_frequency_7d)
            AS transaction_frequency_7d,
        if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d
    FROM raw_customers LEFT JOIN newest USING (customer_id)
),
pairs AS (
    SELECT
        customer_id, feature_name,
        max(value) FILTER (side = 'offline') AS offline,
        max(value) FILTER (side = 'online') AS online
    FROM served
    UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id, side))))
    GROUP BY ALL
)
SELECT
    feature_name,
    count(customer_id) AS customer_count,
    count(*) FILTER (offline IS DISTINCT FROM online) AS mismatch_count,
    count(offline) FILTER (online IS NULL) AS only_offline,
    count(online) FILTER (offline IS NULL) AS only_online,
    count(*) FILTER (offline <> online) AS different_values
FROM (
    VALUES
        ('total_transactions_30d'),
        ('total_spend_30d'),
        ('avg_transaction_amount_30d'),
        ('max_transaction_amount_30d'),
        ('min_transaction_amount_30d'),
        ('std_transaction_amount_30d'),
        ('unique_merchants_30d'),
        ('days_since_last_transaction'),
        ('transaction_frequency_7d'),
        ('spend_trend_7d_vs_30d')
) features (feature_name)
LEFT JOIN pairs USING (feature_name)
GROUP BY ALL
