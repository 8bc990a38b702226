-- Why each failing customer lookup fails.
WITH offline AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
online AS (
    SELECT * FROM customer_feature_history
    WHERE greatest(event_timestamp, created_timestamp) <= TIMESTAMP '2025-06-30 23:45:00'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    customer_id,
    CASE
        WHEN offline.event_timestamp IS NULL THEN 'new_entity'
        WHEN offline.event_timestamp < TIMESTAMP '2025-06-30' THEN 'ttl_expired'
        WHEN offline.event_timestamp IS DISTINCT FROM online.event_timestamp
            OR offline.created_timestamp <> online.created_timestamp THEN 'not_materialized'
        ELSE 'stored_null'
    END AS null_cause,
    offline.event_timestamp AS offline_timestamp,
    online.event_timestamp AS online_timestamp
FROM raw_customers
LEFT JOIN offline USING (customer_id)
LEFT JOIN online USING (customer_id)
WHERE if(isnan(online.total_spend_30d), NULL, online.total_spend_30d) IS NULL
    OR online.event_timestamp < TIMESTAMP '2025-06-30'
