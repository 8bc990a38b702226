-- The first transactions by id.
SELECT transaction_id, customer_id, event_timestamp
FROM raw_transactions
ORDER BY ALL NULLS LAST
LIMIT 5000
