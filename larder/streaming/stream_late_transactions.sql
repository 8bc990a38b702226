-- The distinct transactions that arrived within an hour.
SELECT DISTINCT
    transaction_id,
    customer_id,
    product_id,
    if(isnan(amount), NULL, amount) AS amount,
    merchant_category,
    event_timestamp
FROM raw_transactions
WHERE transaction_id IS NOT NULL AND created_timestamp <= event_timestamp + INTERVAL 1 HOUR
