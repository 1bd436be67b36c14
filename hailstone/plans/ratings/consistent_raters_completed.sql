SELECT client_id, email
FROM completed LEFT JOIN client USING (client_id)
GROUP BY ALL
HAVING count(DISTINCT [driver_id]) = count(DISTINCT [driver_id]) FILTER (driver_rated)
