-- Every known customer's purchases over all time.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
)
SELECT
    customer_id,
    count(amount) AS txn_count,
    avg(amount) AS avg_amount,
    max(amount) AS max_amount,
    count(DISTINCT merchant_category) AS unique_categories
FROM raw_customers LEFT JOIN transactions USING (customer_id)
GROUP BY ALL
