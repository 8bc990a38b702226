-- 30-day and lifetime features per customer and product.
WITH transactions AS (
    SELECT
        * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 30 DAY AS recent
    FROM raw_transactions
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
)
SELECT
    customer_id,
    product_id,
    count(amount) FILTER (recent) AS txn_count_30d,
    round(coalesce(sum(amount) FILTER (recent), 0), 4) AS spend_30d,
    max(amount) FILTER (recent) AS max_amount_30d,
    count(amount) AS total_orders,
    round(coalesce(sum(amount), 0), 4) AS lifetime_value,
    floor((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(max(event_timestamp))) / 86400e6)::BIGINT
        AS days_since_last_transaction
FROM transactions
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
HAVING bool_or(recent)
