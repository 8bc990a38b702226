-- The age of each source's newest row.
WITH sources (feature_view, row_count, latest_timestamp) AS (
    SELECT 'customer_transaction_features', count(*), max(event_timestamp)
    FROM customer_feature_history
    UNION ALL
    SELECT 'product_catalog_features', count(*), max(event_timestamp)
    FROM product_feature_history
),
aged AS (
    SELECT
        *,
        (epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(latest_timestamp)) / 3600e6 AS age
    FROM sources
)
SELECT
    feature_view,
    row_count,
    latest_timestamp,
    round_even(age * 100, 0) / 100 AS age_hours,
    if(age <= 2, 'FRESH', 'STALE') AS view_status,
    if(bool_and(view_status = 'FRESH') OVER (), 'HEALTHY', 'DEGRADED') AS overall_status
FROM aged
