-- Every transaction with its customer's served features and its risk signals.
WITH customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
served AS (
    SELECT
        s.transaction_id,
        s.customer_id,
        if(isnan(s.amount), NULL, s.amount) AS amount,
        spending.total_transactions_30d,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS avg_transaction_amount_30d,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS std_transaction_amount_30d,
        if(isnan(spending.max_transaction_amount_30d), NULL,
            spending.max_transaction_amount_30d) AS max_transaction_amount_30d,
        profile.customer_segment
    FROM raw_transactions s
    LEFT JOIN customers spending
        ON spending.customer_id = s.customer_id
        AND spending.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
    LEFT JOIN customers profile
        ON profile.customer_id = s.customer_id
        AND profile.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 7 DAY
)
SELECT
    *,
    (amount - avg_transaction_amount_30d)
        / if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d)
        AS transaction_amount_zscore,
    coalesce(amount > avg_transaction_amount_30d
        + 2 * if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d), false)::BIGINT
        AS is_high_value_transaction,
    amount / if(avg_transaction_amount_30d < 0.01, 0.01, avg_transaction_amount_30d)
        AS amount_to_avg_ratio,
    coalesce(amount > max_transaction_amount_30d, false)::BIGINT
        AS is_above_spend_pattern
FROM served
