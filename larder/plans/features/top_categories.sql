-- Each customer's three most frequent categories.
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_category))::INT
        AS category_rank,
    merchant_category,
    count(*) AS purchase_count
FROM raw_transactions
WHERE customer_id IS NOT NULL AND merchant_category IS NOT NULL
    AND event_timestamp <= TIMESTAMP '2025-07-01'
GROUP BY customer_id, merchant_category
QUALIFY category_rank <= 3
