-- Profile and catalog features for every purchase, as of its time.
WITH customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
product_versions AS (
    SELECT * FROM product_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY product_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    s.transaction_id,
    s.customer_id,
    s.product_id,
    s.event_timestamp,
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
FROM raw_transactions s
ASOF LEFT JOIN customer_versions customer_match
    ON customer_match.customer_id = s.customer_id
    AND customer_match.event_timestamp <= s.event_timestamp
LEFT JOIN customer_versions profile
    ON profile.customer_id = s.customer_id
    AND profile.event_timestamp = customer_match.event_timestamp
    AND profile.event_timestamp >= s.event_timestamp - INTERVAL 7 DAY
ASOF LEFT JOIN product_versions product_match
    ON product_match.product_id = s.product_id
    AND product_match.event_timestamp <= s.event_timestamp
LEFT JOIN product_versions listing
    ON listing.product_id = s.product_id
    AND listing.event_timestamp = product_match.event_timestamp
    AND listing.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY
