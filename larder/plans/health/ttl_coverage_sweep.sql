-- The labels' coverage and mean feature age under five times to live.
WITH ages (feature_table, age) AS (
    SELECT 'customer', (epoch_us(s.event_timestamp) - epoch_us(h.event_timestamp)) / 3600e6
    FROM label_events s
    ASOF LEFT JOIN customer_feature_history h
        ON h.customer_id = s.customer_id AND h.event_timestamp <= s.event_timestamp
    UNION ALL
    SELECT 'product', (epoch_us(s.event_timestamp) - epoch_us(h.event_timestamp)) / 3600e6
    FROM label_events s
    ASOF LEFT JOIN product_feature_history h
        ON h.product_id = s.product_id AND h.event_timestamp <= s.event_timestamp
)
SELECT
    feature_table,
    ttl_hours,
    (SELECT count(*) FROM label_events) AS label_count,
    count(*) FILTER (age <= ttl_hours) AS covered_count,
    avg(age) FILTER (age <= ttl_hours) AS mean_age_hours
FROM (
    SELECT *, unnest([1, 6, 24, 48, 168]) AS ttl_hours
    FROM (VALUES ('customer'), ('product')) sources (feature_table)
)
LEFT JOIN ages USING (feature_table)
GROUP BY feature_table, ttl_hours
