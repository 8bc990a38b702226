-- Errors by type and hour, with their running total.
WITH hourly AS (
    SELECT
        error_type,
        date_trunc('hour', logged_at) AS hour_start,
        count(DISTINCT log_id) AS error_count
    FROM server_log
    WHERE error_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(error_count) OVER (PARTITION BY error_type ORDER BY hour_start))::BIGINT AS errors_total
FROM hourly
