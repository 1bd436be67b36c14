SELECT client_id, email, count(DISTINCT request_month) AS months
FROM completed JOIN client USING (client_id)
GROUP BY ALL
UNION
SELECT NULL, NULL, 0 FROM ride ANTI JOIN client USING (client_id) WHERE dropped_off
