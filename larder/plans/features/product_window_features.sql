-- The 30-day features of every product that sold.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
)
SELECT
    product_id,
    count(amount) AS txn_count_30d,
    avg(amount) AS avg_amount_30d,
    max(amount) AS max_amount_30d,
    count(DISTINCT merchant_category) AS unique_categories
FROM transactions
WHERE product_id IS NOT NULL
    AND event_timestamp BETWEEN TIMESTAMP '2025-07-01' - INTERVAL 30 DAY AND TIMESTAMP '2025-07-01'
GROUP BY ALL
