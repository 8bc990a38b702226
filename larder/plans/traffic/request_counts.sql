-- Requests by method, endpoint and status.
SELECT http_method, endpoint, status_code, count(DISTINCT log_id) AS request_count
FROM server_log
GROUP BY ALL
