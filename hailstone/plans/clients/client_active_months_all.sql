SELECT client_id, email, count(DISTINCT request_month) AS months
FROM client LEFT JOIN completed USING (client_id)
GROUP BY ALL
