-- The share of customers who are served a 30-day spend.
WITH customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    count(*) AS entities_checked,
    count(if(isnan(spending.total_spend_30d), NULL, spending.total_spend_30d))
        AS entities_with_data,
    round_even(1000 * entities_with_data / nullif(entities_checked, 0), 0) / 10 AS coverage_pct,
    if(20 * entities_with_data > 19 * entities_checked, 'HEALTHY', 'DEGRADED') AS coverage_status
FROM raw_customers s
LEFT JOIN customers spending
    ON spending.customer_id = s.customer_id
    AND spending.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
