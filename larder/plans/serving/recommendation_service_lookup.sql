-- Profile and catalog features for every position of a valid recommendation request.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests WHERE endpoint = '/features/batch'
),
asked AS (
    SELECT
        request_id,
        unnest(range(json_array_length(body, '$.entities.customer_id')::BIGINT))::INT
            AS entity_index,
        unnest(json_extract_string(body, '$.entities.customer_id[*]')) AS customer_id,
        unnest(json_extract_string(body, '$.entities.product_id[*]')) AS product_id
    FROM requests
    WHERE json_extract_string(body, '$.feature_service') = 'recommendation_engine'
        AND list_distinct(json_type(body, '$.entities.*')) = ['ARRAY']
        AND list_unique(json_array_length(body, '$.entities.*')) = 1
        AND list_has_all(
            json_keys(body, '$.entities'),
            ['customer_id', 'product_id']
        )
        AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.entities.customer_id[*]'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.entities.product_id[*]'))
),
customers AS (
    SELECT * FROM customer_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
products AS (
    SELECT * FROM product_feature_history
    WHERE event_timestamp <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    s.*,
    profile.account_age_days,
    profile.customer_segment,
    if(isnan(profile.lifetime_value), NULL, profile.lifetime_value) AS lifetime_value,
    profile.total_orders,
    profile.preferred_category,
    if(isnan(profile.avg_order_value), NULL, profile.avg_order_value) AS avg_order_value,
    listing.product_name,
    listing.category,
    if(isnan(listing.price), NULL, listing.price) AS price,
    if(isnan(listing.avg_rating), NULL, listing.avg_rating) AS avg_rating,
    listing.total_reviews,
    listing.days_since_launch,
    listing.stock_level,
    if(isnan(listing.price_percentile), NULL, listing.price_percentile) AS price_percentile
FROM asked s
LEFT JOIN customers profile
    ON profile.customer_id = s.customer_id
    AND profile.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 7 DAY
LEFT JOIN products listing
    ON listing.product_id = s.product_id
    AND listing.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
