-- Each label's joined value beside the one that had been written by its time.
WITH candidates AS (
    SELECT
        label_id, h.event_timestamp, created_timestamp, if(isnan(total_spend_30d), NULL,
            total_spend_30d) AS spend,
        created_timestamp > s.event_timestamp AS written_later
    FROM label_events s
    JOIN customer_feature_history h
        ON h.customer_id = s.customer_id
        AND h.event_timestamp BETWEEN s.event_timestamp - INTERVAL 1 DAY AND s.event_timestamp
),
joined AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY label_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
),
known AS (
    SELECT * FROM candidates
    WHERE NOT written_later
    QUALIFY row_number() OVER (
        PARTITION BY label_id
        ORDER BY event_timestamp DESC, created_timestamp DESC
    ) = 1
)
SELECT
    label_id,
    joined.event_timestamp AS joined_timestamp,
    joined.spend AS joined_spend,
    known.event_timestamp AS known_timestamp,
    known.spend AS known_spend,
    coalesce(joined.written_later, false) AS leaks
FROM label_events
LEFT JOIN joined USING (label_id)
LEFT JOIN known USING (label_id)
