-- The nine standard rules for stored customer features.
WITH history AS (
    SELECT
        customer_id,
        event_timestamp,
        total_transactions_30d,
        if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
            AS avg_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
            AS max_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
            AS std_transaction_amount_30d
    FROM customer_feature_history
),
counted (rule_name, column_name, unexpected_count) AS (
    SELECT 'between', 'total_transactions_30d',
        count(*) FILTER (total_transactions_30d < 0)
    FROM history
    UNION ALL
    SELECT 'between', 'total_spend_30d',
        count(*) FILTER (total_spend_30d < 0)
    FROM history
    UNION ALL
    SELECT 'between', 'std_transaction_amount_30d',
        count(*) FILTER (std_transaction_amount_30d < 0)
    FROM history
    UNION ALL
    SELECT 'pair_greater', 'max_transaction_amount_30d',
        count(*) FILTER (max_transaction_amount_30d < avg_transaction_amount_30d)
    FROM history
    UNION ALL
    SELECT 'not_null', 'customer_id',
        count(*) FILTER (customer_id IS NULL)
    FROM history
    UNION ALL
    SELECT 'not_null', 'event_timestamp',
        count(*) FILTER (event_timestamp IS NULL)
    FROM history
),
observed (rule_name, column_name, low, high, observed_value) AS (
    SELECT 'max_between', 'event_timestamp', -1, 24,
        (epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(max(event_timestamp))) / 3600e6
    FROM history
    UNION ALL
    SELECT 'mean_between', 'avg_transaction_amount_30d', 1, 10000,
        avg(avg_transaction_amount_30d)
    FROM history
    UNION ALL
    SELECT 'stdev_between', 'total_spend_30d', 0, 100000,
        stddev_samp(total_spend_30d)
    FROM history
),
report AS (
    SELECT *, NULL::DOUBLE AS observed_value, unexpected_count = 0 AS success FROM counted
    UNION ALL
    SELECT
        rule_name, column_name, NULL, observed_value,
        coalesce(observed_value BETWEEN low AND high, false)
    FROM observed
)
SELECT *, bool_and(success) OVER () AS suite_success FROM report
