-- How well the high-value flag predicts fraud.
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
inputs AS (
    SELECT
        is_fraud,
        transaction_amount,
        if(isnan(spending.avg_transaction_amount_30d), NULL,
            spending.avg_transaction_amount_30d) AS mean,
        if(isnan(spending.std_transaction_amount_30d), NULL,
            spending.std_transaction_amount_30d) AS deviation
    FROM labels s
    ASOF LEFT JOIN customer_versions customer_match
        ON customer_match.customer_id = s.customer_id
        AND customer_match.event_timestamp <= s.event_timestamp
    LEFT JOIN customer_versions spending
        ON spending.customer_id = s.customer_id
        AND spending.event_timestamp = customer_match.event_timestamp
        AND spending.event_timestamp >= s.event_timestamp - INTERVAL 1 DAY
    WHERE is_fraud IN (0, 1)
),
predictions AS (
    SELECT
        is_fraud,
        if(transaction_amount > mean + 2 * if(deviation < 1, 1, deviation), 1, 0) AS predicted
    FROM inputs
),
classes AS (
    SELECT
        class,
        count(*) FILTER (is_fraud = class) AS support,
        count(*) FILTER (predicted = class) AS called,
        count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
        coalesce(hits / nullif(called, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score
    FROM (VALUES (0), (1)) known (class)
    LEFT JOIN predictions ON class IN (is_fraud, predicted)
    GROUP BY class
)
SELECT class::VARCHAR AS row_name, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT
    'weighted avg',
    coalesce(sum(precision_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(recall_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(f1_score * support) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'accuracy', coalesce(avg((is_fraud = predicted)::INT), 0) AS share, share, share, count(*)
FROM predictions
