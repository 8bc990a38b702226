-- Per view, the nulls among the values that lookups were served at their own time.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests
),
customer_lookups AS (
    SELECT
        request_id,
        requested_at,
        unnest(range(json_array_length(body, '$.customer_ids')::BIGINT))::INT AS entity_index,
        unnest(json_extract_string(body, '$.customer_ids[*]')) AS customer_id
    FROM requests
    WHERE list_has_all(['VARCHAR'], json_type(body, '$.customer_ids[*]'))
        AND endpoint = '/features/customer'
),
product_lookups AS (
    SELECT
        request_id,
        requested_at,
        unnest(range(json_array_length(body, '$.product_ids')::BIGINT))::INT AS entity_index,
        unnest(json_extract_string(body, '$.product_ids[*]')) AS product_id
    FROM requests
    WHERE list_has_all(['VARCHAR'], json_type(body, '$.product_ids[*]'))
        AND endpoint = '/features/product'
),
customer_rows AS (
    SELECT h.*, s.requested_at
    FROM customer_lookups s
    LEFT JOIN customer_feature_history h
        ON h.customer_id = s.customer_id
        AND greatest(h.event_timestamp, h.created_timestamp) <= s.requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, entity_index ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
product_rows AS (
    SELECT h.*, s.requested_at
    FROM product_lookups s
    LEFT JOIN product_feature_history h
        ON h.product_id = s.product_id
        AND greatest(h.event_timestamp, h.created_timestamp) <= s.requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, entity_index ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
counted (feature_view, lookup_count, value_count, filled) AS (
    SELECT 'customer_transaction_features', count(*), 5 * count(*), sum(list_count([
        total_transactions_30d::VARCHAR,
        if(isnan(total_spend_30d), NULL, total_spend_30d)::VARCHAR,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)::VARCHAR,
        unique_merchants_30d::VARCHAR,
        days_since_last_transaction::VARCHAR
    ])) FILTER (event_timestamp >= requested_at - INTERVAL 1 DAY)
    FROM customer_rows
    UNION ALL
    SELECT 'customer_profile_features', count(*), 3 * count(*), sum(list_count([
        customer_segment::VARCHAR,
        if(isnan(lifetime_value), NULL, lifetime_value)::VARCHAR,
        total_orders::VARCHAR
    ])) FILTER (event_timestamp >= requested_at - INTERVAL 7 DAY)
    FROM customer_rows
    UNION ALL
    SELECT 'product_catalog_features', count(*), 7 * count(*), sum(list_count([
        product_name::VARCHAR,
        category::VARCHAR,
        if(isnan(price), NULL, price)::VARCHAR,
        if(isnan(avg_rating), NULL, avg_rating)::VARCHAR,
        total_reviews::VARCHAR,
        stock_level::VARCHAR,
        if(isnan(price_percentile), NULL, price_percentile)::VARCHAR
    ])) FILTER (event_timestamp >= requested_at - INTERVAL 1 DAY)
    FROM product_rows
)
SELECT
    feature_view,
    lookup_count,
    value_count,
    (value_count - coalesce(filled, 0))::BIGINT AS null_count,
    100 * null_count / nullif(value_count, 0) AS null_percent
FROM counted
