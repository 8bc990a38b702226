-- The fraud model's inputs for every decided label, as numbers.
WITH customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    s.label_id,
    s.is_fraud,
    coalesce(spending.total_transactions_30d, 0)::DOUBLE AS total_transactions_30d,
    coalesce(if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d), 0)::DOUBLE
        AS total_spend_30d,
    coalesce(if(isnan(spending.avg_transaction_amount_30d), NULL,
        spending.avg_transaction_amount_30d), 0)::DOUBLE
        AS avg_transaction_amount_30d,
    coalesce(if(isnan(spending.max_transaction_amount_30d), NULL,
        spending.max_transaction_amount_30d), 0)::DOUBLE
        AS max_transaction_amount_30d,
    coalesce(if(isnan(spending.std_transaction_amount_30d), NULL,
        spending.std_transaction_amount_30d), 0)::DOUBLE
        AS std_transaction_amount_30d,
    coalesce(spending.unique_merchants_30d, 0)::DOUBLE AS unique_merchants_30d,
    coalesce(if(isnan(profile.lifetime_value), NULL, profile.lifetime_value), 0)::DOUBLE
        AS lifetime_value,
    coalesce(profile.account_age_days, 0)::DOUBLE AS account_age_days,
    dense_rank() OVER (ORDER BY coalesce(profile.customer_segment, 'unknown')) - 1
        AS customer_segment_encoded
FROM label_events s
ASOF LEFT JOIN customer_versions customer_match
    ON customer_match.customer_id = s.customer_id
    AND customer_match.event_timestamp <= s.event_timestamp
LEFT JOIN customer_versions spending
    ON spending.customer_id = s.customer_id
    AND spending.event_timestamp = customer_match.event_timestamp
    AND spending.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY
LEFT JOIN customer_versions profile
    ON profile.customer_id = s.customer_id
    AND profile.event_timestamp = customer_match.event_timestamp
    AND profile.event_timestamp >= s.event_timestamp - INTERVAL 7 DAY
WHERE s.is_fraud IN (0, 1)
