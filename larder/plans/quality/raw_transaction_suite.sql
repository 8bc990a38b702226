-- The eleven standard rules for raw transactions.
WITH transactions AS (
    SELECT
        * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        count(transaction_id) OVER (PARTITION BY transaction_id) AS copies
    FROM raw_transactions
),
report (rule_name, column_name, checked_count, unexpected_count) AS (
    SELECT 'exists', 'transaction_id', count(*), 0::BIGINT FROM transactions
    UNION ALL
    SELECT 'exists', 'customer_id', count(*), 0::BIGINT FROM transactions
    UNION ALL
    SELECT 'exists', 'amount', count(*), 0::BIGINT FROM transactions
    UNION ALL
    SELECT 'exists', 'event_timestamp', count(*), 0::BIGINT FROM transactions
    UNION ALL
    SELECT 'not_null', 'transaction_id', count(*), count(*) - count(transaction_id)
    FROM transactions
    UNION ALL
    SELECT 'not_null', 'customer_id', count(*), count(*) - count(customer_id)
    FROM transactions
    UNION ALL
    SELECT 'not_null', 'amount', count(*), count(*) - count(amount)
    FROM transactions
    UNION ALL
    SELECT 'between', 'amount', count(amount),
        count(*) FILTER (amount NOT BETWEEN 0.01 AND 100000)
    FROM transactions
    UNION ALL
    SELECT 'unique', 'transaction_id', count(transaction_id),
        count(*) FILTER (copies > 1)
    FROM transactions
    UNION ALL
    SELECT 'pattern', 'customer_id', count(customer_id),
        count(*) FILTER (NOT regexp_full_match(customer_id, 'C[0-9]{5}'))
    FROM transactions
    UNION ALL
    SELECT 'in_set', 'merchant_category', count(merchant_category), count(*) FILTER (
        merchant_category NOT IN ('electronics', 'clothing', 'food', 'home', 'sports', 'books')
    )
    FROM (SELECT DISTINCT merchant_category FROM transactions)
)
SELECT
    *,
    100 * unexpected_count / nullif(checked_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success,
    max(unexpected_count) OVER () = 0 AS suite_success
FROM report
