-- All-time sales of every catalog product.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
)
SELECT
    product_id,
    round(coalesce(sum(amount), 0), 4) AS total_sales,
    count(amount) AS num_purchases
FROM raw_products LEFT JOIN transactions USING (product_id)
GROUP BY ALL
