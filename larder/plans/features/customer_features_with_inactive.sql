-- Every known customer's spending features, with defaults for an empty window.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount), TIMESTAMP '2025-07-01' AS instant
    FROM raw_transactions
),
windows AS (
    SELECT
        customer_id,
        count(amount) AS purchases,
        coalesce(sum(amount), 0) AS spend,
        coalesce(avg(amount), 0) AS mean,
        coalesce(max(amount), 0) AS most,
        coalesce(min(amount), 0) AS lowest,
        coalesce(stddev_samp(amount), 0) AS deviation,
        count(DISTINCT merchant_category) AS categories,
        min(floor((epoch_us(instant) - epoch_us(event_timestamp)) / 86400e6)::BIGINT) AS idle_days,
        count(amount) FILTER (t.event_timestamp >= instant - INTERVAL 7 DAY)
            AS week_purchases,
        coalesce(sum(amount) FILTER (t.event_timestamp >= instant - INTERVAL 7 DAY), 0)
            AS week_spend
    FROM transactions t
    WHERE event_timestamp BETWEEN instant - INTERVAL 30 DAY AND instant
    GROUP BY ALL
),
features AS (
    SELECT
        customer_id,
        purchases AS total_transactions_30d,
        round_even(spend * 1e4, 0) / 1e4 AS total_spend_30d,
        round_even(mean * 1e4, 0) / 1e4 AS avg_transaction_amount_30d,
        round_even(most * 1e4, 0) / 1e4 AS max_transaction_amount_30d,
        round_even(lowest * 1e4, 0) / 1e4 AS min_transaction_amount_30d,
        round_even(deviation * 1e4, 0) / 1e4 AS std_transaction_amount_30d,
        categories AS unique_merchants_30d,
        idle_days AS days_since_last_transaction,
        round_even(week_purchases / 7 * 1e4, 0) / 1e4 AS transaction_frequency_7d,
        round_even(week_spend / greatest(spend, 0.01) * 1e4, 0) / 1e4 AS spend_trend_7d_vs_30d
    FROM windows
)
SELECT
    customer_id,
    coalesce(total_transactions_30d, 0) AS total_transactions_30d,
    coalesce(total_spend_30d, 0) AS total_spend_30d,
    coalesce(avg_transaction_amount_30d, 0) AS avg_transaction_amount_30d,
    coalesce(max_transaction_amount_30d, 0) AS max_transaction_amount_30d,
    coalesce(min_transaction_amount_30d, 0) AS min_transaction_amount_30d,
    coalesce(std_transaction_amount_30d, 0) AS std_transaction_amount_30d,
    coalesce(unique_merchants_30d, 0) AS unique_merchants_30d,
    coalesce(days_since_last_transaction, 999) AS days_since_last_transaction,
    coalesce(transaction_frequency_7d, 0) AS transaction_frequency_7d,
    coalesce(spend_trend_7d_vs_30d, 0) AS spend_trend_7d_vs_30d
FROM raw_customers LEFT JOIN features USING (customer_id)
