-- Each product's newest row among those that some run saw, with the first run that saw it.
WITH ends AS (
    SELECT unnest(['2025-06-13', '2025-06-22', '2025-06-30', '2025-07-01']::TIMESTAMP[])
        AS materialized_at
),
runs AS (
    SELECT materialized_at, lag(materialized_at) OVER (ORDER BY materialized_at) AS previous
    FROM ends
),
seen AS (
    SELECT * FROM product_feature_history
    JOIN runs ON greatest(event_timestamp, created_timestamp) <= materialized_at
    WHERE previous IS NULL OR event_timestamp >= previous
),
newest AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY event_timestamp DESC, created_timestamp DESC, materialized_at
    ) = 1
)
SELECT
    product_id,
    event_timestamp,
    created_timestamp,
    product_name,
    category,
    if(isnan(price), NULL, price) AS price,
    if(isnan(avg_rating), NULL, avg_rating) AS avg_rating,
    total_reviews,
    days_since_launch,
    stock_level,
    if(isnan(price_percentile), NULL, price_percentile) AS price_percentile,
    materialized_at
FROM newest
