-- The served features of every product in a valid product request.
WITH requests AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM feature_requests WHERE endpoint = '/features/product'
),
asked AS (
    SELECT
        request_id,
        unnest(range(json_array_length(body, '$.product_ids')::BIGINT))::INT AS entity_index,
        unnest(json_extract_string(body, '$.product_ids[*]')) AS product_id
    FROM requests
    WHERE list_has_all(['VARCHAR'], json_type(body, '$.product_ids[*]'))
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
    listing.product_name,
    listing.category,
    if(isnan(listing.price), NULL, listing.price) AS price,
    if(isnan(listing.avg_rating), NULL, listing.avg_rating) AS avg_rating,
    listing.total_reviews,
    listing.stock_level,
    if(isnan(listing.price_percentile), NULL, listing.price_percentile) AS price_percentile
FROM asked s
LEFT JOIN products listing
    ON listing.product_id = s.product_id
    AND listing.event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 1 DAY
