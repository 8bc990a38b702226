-- The stability index over bin densities, of 2025-06-29 against 2025-06-02.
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
            if(isnan(spend_trend_7d_vs_30d), NULL, spend_trend_7d_vs_30d) AS spend_trend_7d_vs_30d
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
binned AS (
    SELECT
        event_date, feature_name,
        len(list_filter(range(1, 10), lambda i: value >= low + i * width)) AS bin,
        count(*) AS n
    FROM history JOIN ranges USING (feature_name)
    WHERE value BETWEEN low AND high
    GROUP BY ALL
),
bins AS (
    SELECT
        feature_name, bin, width,
        coalesce(sum(n) FILTER (event_date = DATE '2025-06-02'), 0) AS earlier,
        coalesce(sum(n) FILTER (event_date = DATE '2025-06-29'), 0) AS later
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
    LEFT JOIN binned USING (feature_name, bin)
    GROUP BY ALL
),
densities AS (
    SELECT
        feature_name,
        sum(earlier) OVER (PARTITION BY feature_name) AS baseline_count,
        sum(later) OVER (PARTITION BY feature_name) AS current_count,
        greatest(earlier / (baseline_count * width), 1e-6) AS b,
        greatest(later / (nullif(current_count, 0) * width), 1e-6) AS c
    FROM bins
),
scored AS (
    SELECT
        feature_name, baseline_count, current_count,
        sum((c - b) * ln(c / b)) FILTER (current_count > 0) AS psi
    FROM densities
    GROUP BY ALL
)
SELECT
    feature_name,
    coalesce(baseline_count, 0)::BIGINT AS baseline_count,
    coalesce(current_count, 0)::BIGINT AS current_count,
    round(scored.psi, 4) AS psi,
    CASE WHEN scored.psi < 0.1 THEN 'OK' WHEN scored.psi < 0.25 THEN 'MONITOR' ELSE 'ALERT' END
        AS drift_status,
    coalesce(scored.psi > 0.3, true) AS drift_alert
FROM (
    VALUES
        ('total_transactions_30d'),
        ('total_spend_30d'),
        ('avg_transaction_amount_30d'),
        ('max_transaction_amount_30d'),
        ('min_transaction_amount_30d'),
        ('std_transaction_amount_30d'),
        ('unique_merchants_30d'),
        ('days_since_last_transaction'),
        ('transaction_frequency_7d'),
        ('spend_trend_7d_vs_30d')
) features (feature_name)
LEFT JOIN scored USING (feature_name)
