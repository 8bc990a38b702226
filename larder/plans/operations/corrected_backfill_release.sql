WITH midnights AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-04-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)) AS t
), delivered AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM raw_transactions
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
), corrected AS (
    FROM delivered WHERE transaction_id IS NOT NULL AND amount BETWEEN 0.01 AND 100000
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY created_timestamp DESC NULLS LAST, amount DESC, event_timestamp DESC, customer_id DESC
    ) = 1
), snapshots AS (
    SELECT is_staged, t, customer_id,
        count(amount) FILTER (is_recent)::DOUBLE AS total_transactions_30d,
        coalesce(sum(amount) FILTER (is_recent), 0) AS total_spend_30d,
        count(amount)::DOUBLE AS total_orders,
        coalesce(sum(amount), 0) AS lifetime_value
    FROM (
        SELECT *, event_timestamp >= t - INTERVAL 30 DAY AS is_recent
        FROM (SELECT *, false AS is_staged FROM delivered UNION ALL SELECT *, true FROM corrected)
        JOIN midnights ON event_timestamp <= t
    )
    GROUP BY is_staged, t, customer_id HAVING bool_or(is_recent)
), cells AS (
    SELECT * REPLACE (round_even(figure * 1e4, 0) / 1e4 AS figure)
    FROM (
        UNPIVOT snapshots ON total_transactions_30d, total_spend_30d, total_orders, lifetime_value
        INTO NAME feature_name VALUE figure
    )
), changes AS (
    SELECT t, feature_name, customer_id, abs(s.figure - p.figure) AS change
    FROM (FROM cells WHERE NOT is_staged) p
    LEFT JOIN (FROM cells WHERE is_staged) s USING (t, feature_name, customer_id)
), lines AS (
    SELECT t,
        unnest(['total_transactions_30d', 'total_spend_30d', 'total_orders', 'lifetime_value'])
            AS feature_name
    FROM midnights
)
SELECT t::DATE AS snapshot_date, feature_name,
    count(customer_id) - count(change) AS removed_count,
    count(change) AS compared_count,
    count(*) FILTER (change > 0.0005) AS changed_count,
    coalesce(max(change) FILTER (change > 0.0005), 0) AS max_change
FROM lines LEFT JOIN changes USING (t, feature_name)
GROUP BY t, feature_name
