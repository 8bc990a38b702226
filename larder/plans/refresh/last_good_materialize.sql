-- Each entity's newest row among the snapshot dates that pass the gate.
WITH history AS (
    SELECT
        'customer' AS feature_table, customer_id AS entity_id, event_timestamp, created_timestamp,
        if(isnan(total_spend_30d), NULL, total_spend_30d) AS probe_value,
        total_transactions_30d < 0 OR total_spend_30d < 0 AS broken
    FROM customer_feature_history
    UNION ALL
    SELECT
        'product', product_id, event_timestamp, created_timestamp, if(isnan(price), NULL, price),
        price < 0 OR if(isnan(avg_rating), NULL, avg_rating) NOT BETWEEN 0 AND 5
    FROM product_feature_history
),
judged AS (
    SELECT
        *,
        bool_or(coalesce(broken, false))
            OVER (PARTITION BY feature_table, event_timestamp::DATE) AS failed,
        max(event_timestamp) OVER (PARTITION BY feature_table, entity_id) AS newest_of_all
    FROM history
),
chosen AS (
    SELECT * FROM judged
    WHERE NOT failed
    QUALIFY row_number() OVER (
        PARTITION BY feature_table, entity_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    feature_table, entity_id, event_timestamp, created_timestamp, probe_value,
    event_timestamp < newest_of_all AS rolled_back
FROM chosen
