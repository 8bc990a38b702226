-- Each customer feature's nulls in the labels' training set, by cause.
WITH customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
matched AS (
    SELECT
        s.event_timestamp - customer_match.event_timestamp AS age,
        total_transactions_30d IS NULL AS total_transactions_30d,
        if(isnan(total_spend_30d), NULL, total_spend_30d) IS NULL AS total_spend_30d,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d) IS NULL
            AS avg_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d) IS NULL
            AS max_transaction_amount_30d,
        if(isnan(min_transaction_amount_30d), NULL, min_transaction_amount_30d) IS NULL
            AS min_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d) IS NULL
            AS std_transaction_amount_30d,
        unique_merchants_30d IS NULL AS unique_merchants_30d,
        days_since_last_transaction IS NULL AS days_since_last_transaction,
        if(isnan(transaction_frequency_7d), NULL, transaction_frequency_7d) IS NULL
            AS transaction_frequency_7d,
        if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) IS NULL
            AS spend_trend_7d_vs_30d,
        account_age_days IS NULL AS account_age_days,
        customer_segment IS NULL AS customer_segment,
        if(isnan(lifetime_value), NULL, lifetime_value) IS NULL AS lifetime_value,
        total_orders IS NULL AS total_orders,
        preferred_category IS NULL AS preferred_category,
        if(isnan(avg_order_value), NULL, avg_order_value) IS NULL AS avg_order_value
    FROM label_events s
    ASOF LEFT JOIN customer_versions customer_match
        ON customer_match.customer_id = s.customer_id
        AND customer_match.event_timestamp <= s.event_timestamp
),
cells AS (
    SELECT *, to_days(if(feature_name IN (
        'account_age_days', 'customer_segment', 'lifetime_value', 'total_orders',
        'preferred_category', 'avg_order_value'
    ), 7, 1)) AS ttl
    FROM matched UNPIVOT (is_null FOR feature_name IN (COLUMNS(* EXCLUDE (age))))
)
SELECT
    feature_name,
    count(is_null) AS row_count,
    count(*) FILTER (is_null OR age > ttl) AS null_count,
    count(is_null) FILTER (age IS NULL) AS unmatched_count,
    count(*) FILTER (age > ttl) AS expired_count,
    count(*) FILTER (is_null AND age <= ttl) AS stored_null_count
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
        ('spend_trend_7d_vs_30d'),
        ('account_age_days'),
        ('customer_segment'),
        ('lifetime_value'),
        ('total_orders'),
        ('preferred_category'),
        ('avg_order_value')
) features (feature_name)
LEFT JOIN cells USING (feature_name)
GROUP BY ALL
