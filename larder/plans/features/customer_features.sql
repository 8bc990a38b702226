-- Each recently active customer's spending and profile features.
WITH instants AS (
    SELECT TIMESTAMP '2025-07-01' AS instant
),
transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
),
known AS (
    SELECT * FROM transactions JOIN instants ON event_timestamp <= instant
    WHERE customer_id IS NOT NULL
),
windows AS (
    SELECT
        customer_id,
        instant,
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
    FROM known t
    WHERE event_timestamp >= instant - INTERVAL 30 DAY
    GROUP BY ALL
),
lifetimes AS (
    SELECT
        customer_id,
        instant,
        coalesce(sum(amount), 0) AS all_spend,
        count(amount) AS total_orders,
        avg(amount) AS all_mean
    FROM known
    GROUP BY ALL
),
favourites AS (
    SELECT customer_id, instant, merchant_category AS preferred_category
    FROM known
    WHERE merchant_category IS NOT NULL
    GROUP BY customer_id, instant, merchant_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, instant ORDER BY count(*) DESC, merchant_category
    ) = 1
)
SELECT
    customer_id,
    instant AS event_timestamp,
    instant AS created_timestamp,
    purchases AS total_transactions_30d,
    round_even(spend * 1e4, 0) / 1e4 AS total_spend_30d,
    round_even(mean * 1e4, 0) / 1e4 AS avg_transaction_amount_30d,
    round_even(most * 1e4, 0) / 1e4 AS max_transaction_amount_30d,
    round_even(lowest * 1e4, 0) / 1e4 AS min_transaction_amount_30d,
    round_even(deviation * 1e4, 0) / 1e4 AS std_transaction_amount_30d,
    categories AS unique_merchants_30d,
    idle_days AS days_since_last_transaction,
    round_even(week_purchases / 7 * 1e4, 0) / 1e4 AS transaction_frequency_7d,
    round_even(week_spend / greatest(spend, 0.01) * 1e4, 0) / 1e4 AS spend_trend_7d_vs_30d,
    floor((epoch_us(instant) - epoch_us(signup_date)) / 86400e6)::BIGINT AS account_age_days,
    segment AS customer_segment,
    round_even(all_spend * 1e4, 0) / 1e4 AS lifetime_value,
    total_orders,
    preferred_category,
    round_even(all_mean * 1e4, 0) / 1e4 AS avg_order_value
FROM windows
JOIN lifetimes USING (customer_id, instant)
LEFT JOIN favourites USING (customer_id, instant)
LEFT JOIN raw_customers USING (customer_id)
