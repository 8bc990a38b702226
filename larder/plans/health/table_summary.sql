-- Rows, entities and time range of five tables.
SELECT
    'raw_transactions' AS table_name,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS entity_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM raw_transactions
UNION ALL
SELECT
    'label_events' AS table_name,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS entity_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM label_events
UNION ALL
SELECT
    'customer_feature_history' AS table_name,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS entity_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM customer_feature_history
UNION ALL
SELECT
    'product_feature_history' AS table_name,
    count(*) AS row_count,
    count(DISTINCT product_id) AS entity_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM product_feature_history
UNION ALL
SELECT
    'feature_pushes' AS table_name,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS entity_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM feature_pushes
