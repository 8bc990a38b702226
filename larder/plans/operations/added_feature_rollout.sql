WITH readers AS (
    SELECT label_id, customer_id, event_timestamp AS read_at FROM label_events
    UNION ALL
    SELECT NULL, customer_id, TIMESTAMP '2025-07-01' FROM raw_customers
), matches AS (
    SELECT r.label_id, r.customer_id, h.event_timestamp AS feature_timestamp,
        if(isnan(h.total_spend_30d), NULL, h.total_spend_30d) AS total_spend_30d
    FROM readers r
    LEFT JOIN customer_feature_history h ON h.customer_id = r.customer_id
        AND h.event_timestamp BETWEEN r.read_at - INTERVAL 1 DAY AND r.read_at
    QUALIFY row_number() OVER (
        PARTITION BY r.label_id, r.customer_id
        ORDER BY h.event_timestamp DESC, h.created_timestamp DESC
    ) = 1
)
SELECT m.label_id, m.customer_id, m.feature_timestamp, m.total_spend_30d,
    CASE WHEN m.feature_timestamp IS NOT NULL
        THEN round_even(coalesce(sum(if(isnan(t.amount), NULL, t.amount)), 0) * 1e4, 0) / 1e4
    END AS total_spend_7d
FROM matches m
LEFT JOIN raw_transactions t ON t.customer_id = m.customer_id
    AND t.event_timestamp BETWEEN m.feature_timestamp - INTERVAL 7 DAY AND m.feature_timestamp
GROUP BY m.label_id, m.customer_id, m.feature_timestamp, m.total_spend_30d
