-- Each snapshot date once every restatement has been applied.
WITH stored AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
)
SELECT
    event_timestamp::DATE AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    max(created_timestamp) AS newest_created,
    round(coalesce(sum(if(isnan(total_spend_30d), NULL, total_spend_30d)), 0), 4) AS total_spend
FROM stored
GROUP BY ALL
