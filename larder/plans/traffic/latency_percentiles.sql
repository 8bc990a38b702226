-- Exact latency statistics per endpoint.
WITH requests AS (
    SELECT DISTINCT *, duration_seconds * 1000 AS ms
    FROM server_log WHERE if(isnan(duration_seconds), NULL, duration_seconds) >= 0
)
SELECT
    endpoint,
    count(*) AS request_count,
    avg(ms) AS mean_ms,
    median(ms) AS p50_ms,
    list_sort(list(ms), 'ASC', 'NULLS LAST')[(count(ms) * 95 + 99) // 100] AS p95_ms,
    list_sort(list(ms), 'ASC', 'NULLS LAST')[(count(ms) * 99 + 99) // 100] AS p99_ms
FROM requests
GROUP BY endpoint
