-- The area under each risk signal's ROC curve, from the mean ranks of the fraudulent payments.
WITH labels AS (
    SELECT * REPLACE (if(isnan(transaction_amount), NULL, transaction_amount)
        AS transaction_amount) FROM label_events
),
customer_versions AS (
    SELECT * FROM customer_feature_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_timestamp ORDER BY created_timestamp DESC
    ) = 1
),
joined AS (
    SELECT
        s.transaction_amount,
        s.is_fraud,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS avg_transaction_amount_30d,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS std_transaction_amount_30d,
        if(isnan(spending.max_transaction_amount_30d), NULL,
            spending.max_transaction_amount_30d) AS max_transaction_amount_30d
    FROM labels s
    ASOF LEFT JOIN customer_versions customer_match
        ON customer_match.customer_id = s.customer_id
        AND customer_match.event_timestamp <= s.event_timestamp
    LEFT JOIN customer_versions spending
        ON spending.customer_id = s.customer_id
        AND spending.event_timestamp = customer_match.event_timestamp
        AND spending.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY
),
signals AS (
    SELECT
        is_fraud,
        (transaction_amount - avg_transaction_amount_30d)
            / if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d)
            AS transaction_amount_zscore,
        coalesce(transaction_amount > avg_transaction_amount_30d
            + 2 * if(std_transaction_amount_30d < 1, 1, std_transaction_amount_30d), false)::BIGINT
            AS is_high_value_transaction,
        transaction_amount / if(avg_transaction_amount_30d < 0.01, 0.01, avg_transaction_amount_30d)
            AS amount_to_avg_ratio,
        coalesce(transaction_amount > max_transaction_amount_30d, false)::BIGINT
            AS is_above_spend_pattern
    FROM joined WHERE is_fraud IN (0, 1)
),
ranked AS (
    SELECT
        feature_name, is_fraud,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM signals UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (is_fraud))))
    WINDOW by_value AS (PARTITION BY feature_name ORDER BY value)
)
SELECT
    feature_name,
    count(*) FILTER (is_fraud = 1) AS positives,
    count(*) FILTER (is_fraud = 0) AS negatives,
    (sum(mean_rank * is_fraud) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY feature_name
