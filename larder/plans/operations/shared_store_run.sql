WITH written AS (
    SELECT 'history' AS writer, customer_id, event_timestamp, created_timestamp,
        NULL::BIGINT AS push_id, true AS is_kept, total_transactions_30d, total_orders
    FROM customer_feature_history WHERE event_timestamp <> TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT 'batch', customer_id, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01', NULL, true,
        count(if(isnan(amount), NULL, amount))
            FILTER (event_timestamp >= TIMESTAMP '2025-06-01'),
        count(if(isnan(amount), NULL, amount))
    FROM raw_transactions WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    GROUP BY customer_id HAVING max(event_timestamp) >= TIMESTAMP '2025-06-01'
    UNION ALL
    SELECT 'push', customer_id, event_timestamp, created_timestamp, push_id,
        push_mode = 'ONLINE_AND_OFFLINE', total_transactions_30d, NULL
    FROM feature_pushes
), readers AS MATERIALIZED (
    SELECT *, row_number() OVER () AS reader
    FROM (
        SELECT label_id, customer_id, event_timestamp AS read_at FROM label_events
        UNION ALL
        SELECT NULL, customer_id, TIMESTAMP '2025-07-01 06:00:00' FROM raw_customers
    )
), visible AS (
    SELECT reader, read_at, w.*,
        row_number() OVER (
            PARTITION BY reader
            ORDER BY event_timestamp DESC, created_timestamp DESC NULLS LAST, push_id DESC NULLS LAST
        ) AS place
    FROM readers r JOIN written w ON w.customer_id = r.customer_id
    WHERE event_timestamp BETWEEN read_at - INTERVAL 7 DAY AND read_at
        AND event_timestamp <= TIMESTAMP '2025-07-01 06:00:00'
        AND (is_kept OR label_id IS NULL)
), spending AS (
    FROM visible WHERE place = 1 AND event_timestamp >= read_at - INTERVAL 1 DAY
), profile AS (
    FROM visible WHERE writer <> 'push' QUALIFY place = min(place) OVER (PARTITION BY reader)
)
SELECT label_id, r.customer_id, s.writer, s.event_timestamp AS feature_timestamp,
    s.total_transactions_30d, p.total_orders
FROM readers r LEFT JOIN spending s USING (reader) LEFT JOIN profile p USING (reader)
