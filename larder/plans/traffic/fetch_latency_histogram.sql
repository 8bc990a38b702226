-- Cumulative fetch durations per feature view.
WITH observations AS (
    SELECT unnest(fetches, recursive := true) FROM (SELECT DISTINCT * FROM server_log)
)
SELECT
    feature_view,
    upper_bound,
    count(*) FILTER (duration_seconds <= upper_bound::DOUBLE) AS fetch_count,
    sum(duration_seconds) AS total_seconds
FROM (
    SELECT *, unnest(['0.001', '0.005', '0.01', '0.025', '0.05', '0.1', '+Inf'])
        AS upper_bound
    FROM observations
    WHERE feature_view IS NOT NULL AND if(isnan(duration_seconds), NULL, duration_seconds) >= 0
)
GROUP BY ALL
