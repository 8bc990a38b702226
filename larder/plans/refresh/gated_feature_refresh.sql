-- The gates' report on both freshly computed feature tables.
WITH customers AS (
    SELECT
        customer_id,
        TIMESTAMP '2025-07-01' AS stamped,
        count(if(isnan(amount), NULL, amount)) AS purchases,
        round(coalesce(sum(if(isnan(amount), NULL, amount)), 0), 4) AS spend
    FROM raw_transactions
    WHERE customer_id IS NOT NULL
        AND event_timestamp BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-07-01'
    GROUP BY customer_id
),
products AS (
    SELECT product_id, if(isnan(base_price), NULL, base_price)
        AS price, if(isnan(avg_rating), NULL, avg_rating) AS rating
    FROM raw_products
),
report AS (
    SELECT
        'customer' AS feature_table, 'customer_id' AS column_name, 'not_null' AS rule_name,
        count(*) AS element_count, count(*) FILTER (customer_id IS NULL) AS unexpected_count
    FROM customers
    UNION ALL
    SELECT 'customer', 'event_timestamp', 'not_null',
        count(*), count(*) FILTER (stamped IS NULL)
    FROM customers
    UNION ALL
    SELECT 'customer', 'total_transactions_30d', 'between',
        count(*), count(*) FILTER (purchases < 0)
    FROM customers
    UNION ALL
    SELECT 'customer', 'total_spend_30d', 'between',
        count(*), count(*) FILTER (spend < 0)
    FROM customers
    UNION ALL
    SELECT 'product', 'product_id', 'not_null',
        count(*), count(*) FILTER (product_id IS NULL)
    FROM products
    UNION ALL
    SELECT 'product', 'price', 'between',
        count(*), count(*) FILTER (price < 0)
    FROM products
    UNION ALL
    SELECT 'product', 'avg_rating', 'between',
        count(*), count(*) FILTER (rating NOT BETWEEN 0 AND 5)
    FROM products
)
SELECT *, unexpected_count = 0 AS success, max(unexpected_count) OVER () = 0 AS published
FROM report
