-- Every transaction's risk signals against the 30 days up to the midnight before it.
WITH transactions AS (
    SELECT
        * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        event_timestamp::DATE::TIMESTAMP AS midnight
    FROM raw_transactions
),
windows AS (
    SELECT
        d.customer_id,
        d.midnight,
        count(amount) AS total_transactions_30d,
        coalesce(avg(amount), 0) AS avg_transaction_amount_30d,
        coalesce(stddev_samp(amount), 0) AS std_transaction_amount_30d,
        coalesce(max(amount), 0) AS max_transaction_amount_30d
    FROM (SELECT DISTINCT customer_id, midnight FROM transactions) d
    JOIN transactions t
        ON t.customer_id = d.customer_id
        AND t.event_timestamp BETWEEN d.midnight - INTERVAL 30 DAY AND d.midnight
    GROUP BY ALL
)
SELECT
    transaction_id,
    customer_id,
    event_timestamp,
    amount,
    total_transactions_30d,
    avg_transaction_amount_30d,
    std_transaction_amount_30d,
    max_transaction_amount_30d,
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
FROM transactions LEFT JOIN windows USING (customer_id, midnight)
