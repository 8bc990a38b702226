-- The nulls in each column of the fraud service's training set.
WITH labels AS (
    SELECT * REPLACE (if(isnan(transaction_amount), NULL, transaction_amount)
        AS transaction_amount) FROM label_events
),
customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
joined AS (
    SELECT
        s.label_id,
        s.customer_id,
        s.event_timestamp,
        s.transaction_amount,
        s.is_fraud,
        spending.total_transactions_30d,
        if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d) AS total_spend_30d,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS avg_transaction_amount_30d,
        if(isnan(spending.max_transaction_amount_30d), NULL,
            spending.max_transaction_amount_30d) AS max_transaction_amount_30d,
        if(isnan(spending.min_transaction_amount_30d), NULL,
            spending.min_transaction_amount_30d) AS min_transaction_amount_30d,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS std_transaction_amount_30d,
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
    FROM labels s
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
),
training AS (
    SELECT
        *,
        (transaction_amount - avg_transaction_amount_30d)
            / if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d)
            AS transaction_amount_zscore,
        coalesce(transaction_amount > avg_transaction_amount_30d
            + 2 * if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d), false)::BIGINT
            AS is_high_value_transaction,
        transaction_amount / if(avg_transaction_amount_30d < 0.01, 0.01, avg_transaction_amount_30d)
            AS amount_to_avg_ratio,
        coalesce(transaction_amount > max_transaction_amount_30d, false)::BIGINT
            AS is_above_spend_pattern
    FROM joined
),
counted AS (
    SELECT count(*) AS row_count, count(COLUMNS(*)) FROM training
)
SELECT column_name, row_count, row_count - filled AS null_count
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
