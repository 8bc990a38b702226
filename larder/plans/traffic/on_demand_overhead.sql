-- Median latency by batch size, with and without on-demand features.
WITH requests AS (
    SELECT DISTINCT *, duration_seconds * 1000 AS ms
    FROM server_log WHERE if(isnan(duration_seconds), NULL, duration_seconds) >= 0
)
SELECT
    num_entities,
    count(*) FILTER (NOT includes_on_demand) AS stored_count,
    median(ms) FILTER (NOT includes_on_demand) AS stored_p50_ms,
    count(*) FILTER (includes_on_demand) AS on_demand_count,
    median(ms) FILTER (includes_on_demand) AS on_demand_p50_ms,
    on_demand_p50_ms - stored_p50_ms AS overhead_ms
FROM requests
WHERE status_code = 200 AND num_entities IS NOT NULL AND includes_on_demand IS NOT NULL
GROUP BY num_entities
