-- What three daily runs store: the customers with a new transaction, from their whole history.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
),
ends AS (
    SELECT unnest(['2025-06-29', '2025-06-30', '2025-07-01']::TIMESTAMP[]) AS run_at
),
runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous FROM ends
),
seen AS (
    SELECT
        customer_id, amount, run_at,
        event_timestamp >= run_at - INTERVAL 30 DAY AS recent,
        previous IS NULL OR event_timestamp > previous AS is_new
    FROM transactions JOIN runs ON event_timestamp <= run_at
)
SELECT
    customer_id,
    run_at AS event_timestamp,
    count(amount) FILTER (recent) AS total_transactions_30d,
    round(coalesce(sum(amount) FILTER (recent), 0), 4) AS total_spend_30d,
    count(amount) AS total_orders,
    round(coalesce(sum(amount), 0), 4) AS lifetime_value,
    segment AS customer_segment
FROM seen LEFT JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, run_at, segment
HAVING bool_or(recent) AND bool_or(is_new)
