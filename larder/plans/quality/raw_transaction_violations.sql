-- Each raw transaction once for every rule that it breaks.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
)
SELECT *, 'null_id' AS rule_name FROM transactions
WHERE transaction_id IS NULL
UNION ALL
SELECT *, 'null_customer' AS rule_name FROM transactions
WHERE customer_id IS NULL
UNION ALL
SELECT *, 'null_amount' AS rule_name FROM transactions
WHERE amount IS NULL
UNION ALL
SELECT *, 'amount_range' AS rule_name FROM transactions
WHERE amount NOT BETWEEN 0.01 AND 100000
UNION ALL
SELECT *, 'customer_pattern' AS rule_name FROM transactions
WHERE NOT regexp_full_match(customer_id, 'C[0-9]{5,}')
UNION ALL
SELECT *, 'unknown_category' AS rule_name FROM transactions
WHERE merchant_category NOT IN ('electronics', 'clothing', 'food', 'home', 'sports', 'books')
UNION ALL
SELECT *, 'repeated_id' AS rule_name FROM transactions
QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) > 1
