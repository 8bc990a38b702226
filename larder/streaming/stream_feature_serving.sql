WITH history AS (
    FROM customer_feature_history WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
), windows AS (
    SELECT customer_id, event_timestamp, if(isnan(amount), NULL, amount) AS amount FROM raw_transactions
    WHERE customer_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY event_timestamp >= max(event_timestamp) OVER (PARTITION BY customer_id) - INTERVAL 30 DAY
), candidates AS (
    SELECT customer_id, 'history' AS origin, event_timestamp, total_transactions_30d,
        if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
            AS avg_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
            AS max_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
            AS std_transaction_amount_30d
    FROM history
    UNION ALL
    SELECT customer_id, 'stream', max(event_timestamp), count(amount),
        round(coalesce(sum(amount), 0), 4), round(coalesce(avg(amount), 0), 4),
        round(coalesce(max(amount), 0), 4), round(coalesce(stddev_samp(amount), 0), 4)
    FROM windows GROUP BY customer_id
)
SELECT c.*, h.customer_segment
FROM candidates c LEFT JOIN history h USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id ORDER BY c.event_timestamp DESC, c.origin = 'stream' DESC
) = 1
