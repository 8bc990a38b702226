-- Every product's catalog features.
WITH filled AS (
    SELECT
        product_id,
        product_name,
        category,
        launch_date,
        coalesce(if(isnan(base_price), NULL, base_price), 0) AS price,
        coalesce(if(isnan(avg_rating), NULL, avg_rating), 0) AS avg_rating,
        coalesce(total_reviews, 0) AS total_reviews,
        coalesce(stock_level, 0) AS stock_level
    FROM raw_products
)
SELECT
    product_id,
    TIMESTAMP '2025-07-01' AS event_timestamp,
    TIMESTAMP '2025-07-01' AS created_timestamp,
    product_name,
    category,
    price,
    avg_rating,
    total_reviews,
    floor((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(launch_date)) / 86400e6)::BIGINT
        AS days_since_launch,
    stock_level,
    round_even((rank() OVER by_price + count(*) OVER by_price) / 2 / count(*) OVER () * 1e4, 0)
        / 1e4 AS price_percentile
FROM filled
WINDOW by_price AS (ORDER BY price)
