-- What four hourly runs store. A run without new rows leaves the checkpoint where it was.
WITH RECURSIVE transactions AS (
    SELECT
        customer_id, if(isnan(amount), NULL, amount) AS amount, event_timestamp AS happened,
        greatest(event_timestamp, created_timestamp) AS seen_from
    FROM raw_transactions
),
runs (run_at, saved) AS (
    SELECT TIMESTAMP '2025-06-30 21:00:00', TIMESTAMP '2025-06-30 20:00:00'
    UNION ALL
    SELECT
        run_at + INTERVAL 1 HOUR,
        if(EXISTS (
            FROM transactions WHERE seen_from <= run_at AND happened > saved - INTERVAL 1 HOUR
        ), run_at, saved)
    FROM runs WHERE run_at < TIMESTAMP '2025-07-01'
)
SELECT
    customer_id,
    run_at AS event_timestamp,
    count(*) FILTER (happened > saved - INTERVAL 1 HOUR) AS new_rows,
    count(*) FILTER (happened > saved - INTERVAL 1 HOUR AND happened <= saved) AS buffered_rows,
    count(amount) AS total_transactions_30d,
    round(coalesce(sum(amount), 0), 4) AS total_spend_30d
FROM runs JOIN transactions ON seen_from <= run_at AND happened >= run_at - INTERVAL 30 DAY
WHERE customer_id IS NOT NULL
GROUP BY customer_id, run_at
HAVING new_rows > 0
