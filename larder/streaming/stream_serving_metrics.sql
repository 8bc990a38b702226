-- Traffic, errors and the latency goal per endpoint and quarter of an hour.
WITH requests AS (
    SELECT DISTINCT *, if(if(isnan(duration_seconds), NULL, duration_seconds) >= 0,
        duration_seconds, NULL) AS seconds
    FROM server_log
)
SELECT
    time_bucket(INTERVAL 15 MINUTE, logged_at) AS window_start,
    endpoint,
    count(*) AS request_count,
    count(*) FILTER (status_code >= 500) AS error_count,
    count(seconds) AS timed_count,
    count(*) FILTER (seconds >= 0.015) AS slow_count,
    avg(seconds) AS mean_seconds,
    20 * slow_count <= nullif(timed_count, 0) AS meets_target
FROM requests
GROUP BY window_start, endpoint
