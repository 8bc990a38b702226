-- Figures of the five tables that a whole run writes.
WITH offline AS (
    SELECT
        'customers' AS kind, customer_id AS entity, event_timestamp, created_timestamp,
        total_transactions_30d AS probe
    FROM customer_feature_history WHERE event_timestamp <> TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT
        'customers', customer_id, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01',
        count(if(isnan(amount), NULL, amount))
    FROM raw_transactions
    WHERE customer_id IS NOT NULL
        AND event_timestamp BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-07-01'
    GROUP BY customer_id
    UNION ALL
    SELECT 'products', product_id, event_timestamp, created_timestamp, total_reviews
    FROM product_feature_history WHERE event_timestamp <> TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT
        'products', product_id, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01',
        coalesce(total_reviews, 0)
    FROM raw_products
),
online AS (
    SELECT * FROM offline
    WHERE event_timestamp BETWEEN TIMESTAMP '2025-06-29' AND TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY kind, entity
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
versions AS (
    SELECT * FROM offline WHERE kind = 'customers'
    QUALIFY row_number() OVER (
        PARTITION BY entity, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
written AS (
    SELECT 'offline_' || kind AS table_name, entity, probe FROM offline
    UNION ALL
    SELECT 'online_' || kind, entity, probe FROM online
    UNION ALL
    SELECT
        'training_set', customer_id,
        if(h.event_timestamp >= t.event_timestamp - INTERVAL 1 DAY, probe, NULL)
    FROM raw_transactions t
    ASOF LEFT JOIN versions h ON entity = customer_id AND h.event_timestamp <= t.event_timestamp
)
SELECT
    table_name,
    count(written.table_name) AS row_count,
    count(DISTINCT entity) AS entity_count,
    count(probe) AS probe_count,
    coalesce(sum(probe), 0)::BIGINT AS probe_sum
FROM (
    VALUES ('offline_customers'), ('offline_products'), ('online_customers'), ('online_products'),
        ('training_set')
) names (table_name)
LEFT JOIN written USING (table_name)
GROUP BY ALL
