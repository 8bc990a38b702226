-- The affinity of every label's customer and product, as of its time.
WITH pair_versions AS (
    SELECT * FROM pair_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    s.label_id,
    pair.event_timestamp AS feature_timestamp,
    if(isnan(pair.affinity_score), NULL, pair.affinity_score) AS affinity_score,
    pair.is_wishlisted,
    pair.last_viewed_at,
    pair.embedding,
    pair.packed_state
FROM label_events s
ASOF LEFT JOIN pair_versions pair
    ON pair.customer_id = s.customer_id AND pair.product_id = s.product_id
    AND pair.event_timestamp <= s.event_timestamp
