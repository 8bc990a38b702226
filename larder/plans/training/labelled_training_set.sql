-- Nine features for every label, as of its time.
WITH customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    s.label_id,
    s.customer_id,
    s.event_timestamp,
    s.is_fraud,
    spending.total_transactions_30d,
    if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d) AS total_spend_30d,
    if(isnan(spending.avg_transaction_amount_30d), NULL, spending.avg_transaction_amount_30d)
        AS avg_transaction_amount_30d,
    if(isnan(spending.max_transaction_amount_30d), NULL, spending.max_transaction_amount_30d)
        AS max_transaction_amount_30d,
    if(isnan(spending.std_transaction_amount_30d), NULL, spending.std_transaction_amount_30d)
        AS std_transaction_amount_30d,
    spending.unique_merchants_30d,
    profile.customer_segment,
    if(isnan(profile.lifetime_value), NULL, profile.lifetime_value) AS lifetime_value,
    profile.account_age_days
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
