-- Each view's time range beside the labels'.
WITH ranges (feature_view, ttl, feature_start, feature_end) AS (
    SELECT 'customer_transaction_features', INTERVAL 1 DAY,
        min(event_timestamp), max(event_timestamp)
    FROM customer_feature_history
    UNION ALL
    SELECT 'customer_profile_features', INTERVAL 7 DAY,
        min(event_timestamp), max(event_timestamp)
    FROM customer_feature_history
    UNION ALL
    SELECT 'product_catalog_features', INTERVAL 1 DAY,
        min(event_timestamp), max(event_timestamp)
    FROM product_feature_history
)
SELECT
    feature_view,
    min(event_timestamp) AS spine_start,
    max(event_timestamp) AS spine_end,
    feature_start,
    feature_end,
    coalesce(spine_start <= feature_end AND feature_start <= spine_end, false) AS ranges_overlap,
    count(*) FILTER (event_timestamp < feature_start) AS labels_too_early,
    count(*) FILTER (event_timestamp > feature_end + ttl) AS labels_too_late
FROM ranges LEFT JOIN label_events ON event_timestamp IS NOT NULL
GROUP BY feature_view, feature_start, feature_end
