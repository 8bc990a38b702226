-- The last week's spend for every stored customer row.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
),
stored AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    h.customer_id,
    h.event_timestamp,
    if(isnan(h.total_spend_30d), NULL, h.total_spend_30d) AS total_spend_30d,
    round(coalesce(sum(t.amount), 0), 4) AS total_spend_7d
FROM stored h
LEFT JOIN transactions t
    ON t.customer_id = h.customer_id
    AND t.event_timestamp BETWEEN h.event_timestamp - INTERVAL 7 DAY AND h.event_timestamp
GROUP BY ALL
