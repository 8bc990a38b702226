-- The trailing features at each of a customer's transaction times, by a plain range join.
WITH transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
),
instants AS (
    SELECT DISTINCT customer_id, event_timestamp AS instant FROM transactions
),
windows AS (
    SELECT
        i.customer_id,
        instant,
        count(amount) AS purchases,
        coalesce(sum(amount), 0) AS spend,
        coalesce(avg(amount), 0) AS mean,
        coalesce(max(amount), 0) AS most,
        coalesce(min(amount), 0) AS lowest,
        coalesce(stddev_samp(amount), 0) AS deviation,
        count(DISTINCT merchant_category) AS categories,
        count(amount) FILTER (t.event_timestamp >= instant - INTERVAL 7 DAY)
            AS week_purchases,
        coalesce(sum(amount) FILTER (t.event_timestamp >= instant - INTERVAL 7 DAY), 0)
            AS week_spend
    FROM instants i
    JOIN transactions t
        ON t.customer_id = i.customer_id
        AND t.event_timestamp BETWEEN instant - INTERVAL 30 DAY AND instant
    GROUP BY ALL
)
SELECT
    customer_id,
    instant AS event_timestamp,
    purchases AS total_transactions_30d,
    spend AS total_spend_30d,
    mean AS avg_transaction_amount_30d,
    most AS max_transaction_amount_30d,
    lowest AS min_transaction_amount_30d,
    deviation AS std_transaction_amount_30d,
    categories AS unique_merchants_30d,
    week_purchases / 7 AS transaction_frequency_7d,
    week_spend / greatest(spend, 0.01) AS spend_trend_7d_vs_30d
FROM windows
