-- The transactions that an hourly refresh would miss, by buffer size.
WITH arrivals AS (
    SELECT
        customer_id, event_timestamp,
        date_trunc('hour', created_timestamp - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR
            AS first_run
    FROM raw_transactions
    WHERE event_timestamp IS NOT NULL AND created_timestamp IS NOT NULL
)
SELECT
    buffer_hours,
    (SELECT count(*) FROM arrivals) AS row_count,
    count(first_run) AS missed_rows,
    count(DISTINCT customer_id) AS missed_customers,
    100 * missed_rows / nullif((SELECT count(*) FROM arrivals), 0) AS missed_percent
FROM (VALUES (0), (1), (6), (24), (168)) buffers (buffer_hours)
LEFT JOIN arrivals ON event_timestamp <= first_run - to_hours(1 + buffer_hours)
GROUP BY buffer_hours
