-- Cumulative request durations per method and endpoint.
WITH requests AS (
    SELECT DISTINCT * FROM server_log WHERE if(isnan(duration_seconds), NULL, duration_seconds) >= 0
)
SELECT
    http_method,
    endpoint,
    upper_bound,
    count(*) FILTER (duration_seconds <= upper_bound::DOUBLE) AS request_count,
    sum(duration_seconds) AS total_seconds
FROM (
    SELECT *, unnest(['0.001', '0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0',
        '+Inf'])
        AS upper_bound
    FROM requests
)
GROUP BY ALL
