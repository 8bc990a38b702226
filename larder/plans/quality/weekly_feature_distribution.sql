-- Each numeric customer feature's distribution per week.
WITH history AS (
    FROM (
        SELECT
            date_trunc('week', event_timestamp)::DATE AS week_start,
            total_transactions_30d::DOUBLE AS total_transactions_30d,
            if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
            if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
                AS avg_transaction_amount_30d,
            if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
                AS max_transaction_amount_30d,
            if(isnan(min_transaction_amount_30d), NULL, min_transaction_amount_30d)
                AS min_transaction_amount_30d,
            if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
                AS std_transaction_amount_30d,
            unique_merchants_30d::DOUBLE AS unique_merchants_30d,
            days_since_last_transaction::DOUBLE AS days_since_last_transaction,
            if(isnan(transaction_frequency_7d), NULL, transaction_frequency_7d)
                AS transaction_frequency_7d,
            if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d,
            account_age_days::DOUBLE AS account_age_days,
            if(isnan(lifetime_value), NULL, lifetime_value) AS lifetime_value,
            total_orders::DOUBLE AS total_orders,
            if(isnan(avg_order_value), NULL, avg_order_value) AS avg_order_value
        FROM customer_feature_history
    ) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (week_start))))
)
SELECT
    week_start,
    feature_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    max(value) AS max_value,
    median(value) AS p50,
    list_sort(list(value), 'ASC', 'NULLS LAST')[(count(value) * 95 + 99) // 100] AS p95,
    list_sort(list(value), 'ASC', 'NULLS LAST')[(count(value) * 99 + 99) // 100] AS p99
FROM history
GROUP BY week_start, feature_name
