-- How each labelled payment relates to the list price and to the last look at the product.
WITH labels AS (
    SELECT * REPLACE (if(isnan(transaction_amount), NULL, transaction_amount)
        AS transaction_amount) FROM label_events
),
pair_versions AS (
    SELECT * FROM pair_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
product_versions AS (
    SELECT * FROM product_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY product_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    s.label_id,
    s.transaction_amount - if(isnan(listing.price), NULL, listing.price) AS price_difference,
    (epoch_us(s.event_timestamp) - epoch_us(pair.last_viewed_at)) / 3600e6 AS hours_since_last_view
FROM labels s
ASOF LEFT JOIN pair_versions pair
    ON pair.customer_id = s.customer_id AND pair.product_id = s.product_id
    AND pair.event_timestamp <= s.event_timestamp
ASOF LEFT JOIN product_versions product_match
    ON product_match.product_id = s.product_id
    AND product_match.event_timestamp <= s.event_timestamp
LEFT JOIN product_versions listing
    ON listing.product_id = s.product_id
    AND listing.event_timestamp = product_match.event_timestamp
    AND listing.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY
