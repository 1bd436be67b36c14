SELECT date_trunc('hour', datetime) AS hour_start, source, count(DISTINCT request_id) AS requests
FROM request
GROUP BY ALL
