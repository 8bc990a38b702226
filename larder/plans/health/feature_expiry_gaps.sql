-- The periods in which an entity's features had expired.
WITH times (feature_view, ttl, entity_id, event_timestamp) AS (
    SELECT 'customer_transaction_features', INTERVAL 1 DAY, customer_id, event_timestamp
    FROM customer_feature_history
    UNION
    SELECT 'customer_profile_features', INTERVAL 7 DAY, customer_id, event_timestamp
    FROM customer_feature_history
    UNION
    SELECT 'product_catalog_features', INTERVAL 1 DAY, product_id, event_timestamp
    FROM product_feature_history
)
SELECT
    feature_view,
    entity_id,
    event_timestamp + ttl AS gap_start,
    coalesce(lead(event_timestamp) OVER in_order, TIMESTAMP '2025-07-01') AS gap_end,
    lead(event_timestamp) OVER in_order IS NULL AS still_open
FROM times
WHERE event_timestamp <= TIMESTAMP '2025-07-01'
WINDOW in_order AS (PARTITION BY feature_view, entity_id ORDER BY event_timestamp)
QUALIFY gap_start < gap_end
