-- The stability index over bin shares, of every date against 2025-06-02.
WITH history AS (
    FROM (
        SELECT
            event_timestamp::DATE AS event_date,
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
    ) UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (event_date))))
),
ranges AS (
    SELECT
        feature_name,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high,
        (high - low) / 10 AS width
    FROM history WHERE event_date = DATE '2025-06-02'
    GROUP BY feature_name
),
baseline AS (
    SELECT
        event_date, feature_name,
        len(list_filter(range(1, 10), lambda i: value >= low + i * width)) AS bin,
        count(*) AS n
    FROM history JOIN ranges USING (feature_name)
    WHERE event_date = DATE '2025-06-02'
    GROUP BY ALL
),
daily AS (
    SELECT
        event_date, feature_name,
        len(list_filter(range(1, 10), lambda i: value >= low + i * width)) AS bin,
        count(*) AS n
    FROM history JOIN ranges USING (feature_name)
    GROUP BY ALL
),
shares AS (
    SELECT
        g.event_date, g.feature_name,
        sum(daily.n) OVER per_day AS current_count,
        greatest(baseline.n / sum(baseline.n) OVER per_day, 1e-6) AS b,
        greatest(daily.n / current_count, 1e-6) AS c
    FROM (
        SELECT *, unnest(range(10)) AS bin
        FROM (SELECT DISTINCT event_date, feature_name FROM daily)
    ) g
    LEFT JOIN daily USING (event_date, feature_name, bin)
    LEFT JOIN baseline USING (feature_name, bin)
    WINDOW per_day AS (PARTITION BY g.event_date, g.feature_name)
)
SELECT
    event_date,
    feature_name,
    current_count::BIGINT AS current_count,
    sum((c - b) * ln(c / b)) AS psi,
    CASE WHEN psi < 0.1 THEN 'OK' WHEN psi < 0.25 THEN 'MONITOR' ELSE 'ALERT' END AS drift_status
FROM shares
GROUP BY event_date, feature_name, current_count
