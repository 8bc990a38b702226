-- The verdict on every date of the customer history.
WITH history AS (
    SELECT
        event_timestamp::DATE AS snapshot_date,
        customer_id,
        total_transactions_30d,
        if(isnan(total_spend_30d), NULL, total_spend_30d) AS total_spend_30d,
        if(isnan(avg_transaction_amount_30d), NULL, avg_transaction_amount_30d)
            AS avg_transaction_amount_30d,
        if(isnan(max_transaction_amount_30d), NULL, max_transaction_amount_30d)
            AS max_transaction_amount_30d,
        if(isnan(min_transaction_amount_30d), NULL, min_transaction_amount_30d)
            AS min_transaction_amount_30d,
        if(isnan(std_transaction_amount_30d), NULL, std_transaction_amount_30d)
            AS std_transaction_amount_30d
    FROM customer_feature_history
),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM history
),
per_date AS (
    SELECT
        snapshot_date,
        count(customer_id) AS row_count,
        min(total_spend_30d) AS min_total_spend,
        count(*) FILTER (total_transactions_30d < 0 OR total_spend_30d < 0) AS blocking_rows,
        count(*) FILTER (
            std_transaction_amount_30d < 0
            OR avg_transaction_amount_30d > max_transaction_amount_30d
            OR avg_transaction_amount_30d < min_transaction_amount_30d
        ) AS warning_rows,
        coalesce(min(total_spend_30d) >= 0, false) AS smoke_passed
    FROM calendar LEFT JOIN history USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    *,
    CASE
        WHEN NOT smoke_passed OR blocking_rows > 0 THEN 'FAIL'
        WHEN warning_rows > 0 THEN 'WARN'
        ELSE 'PASS'
    END AS verdict
FROM per_date
