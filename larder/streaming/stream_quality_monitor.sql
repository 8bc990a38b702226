-- The faults of raw transactions per hour of arrival.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
),
faults AS (
    SELECT
        date_trunc('hour', created_timestamp) AS arrival_hour,
        transaction_id IS NULL AS null_id,
        customer_id IS NULL AS null_customer,
        amount IS NULL AS null_amount,
        amount NOT BETWEEN 0.01 AND 100000 AS amount_range,
        NOT regexp_full_match(customer_id, 'C[0-9]{5,}') AS customer_pattern,
        merchant_category NOT IN ('electronics', 'clothing', 'food', 'home', 'sports', 'books')
            AS unknown_category
    FROM transactions
)
SELECT
    arrival_hour,
    count(*) AS row_count,
    count(*) FILTER (null_id) AS null_ids,
    count(*) FILTER (null_customer) AS null_customers,
    count(*) FILTER (null_amount) AS null_amounts,
    count(*) FILTER (amount_range) AS bad_amounts,
    count(*) FILTER (customer_pattern) AS bad_customers,
    count(*) FILTER (unknown_category) AS bad_categories,
    count(*) FILTER (
        null_id OR null_customer OR null_amount
        OR amount_range OR customer_pattern OR unknown_category
    ) AS failed_rows,
    failed_rows = 0 AS success
FROM faults
GROUP BY arrival_hour
