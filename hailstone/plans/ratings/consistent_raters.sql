SELECT client_id, email
FROM ride LEFT JOIN client USING (client_id)
WHERE requested
GROUP BY ALL
HAVING count(DISTINCT [driver_id]) = count(DISTINCT [driver_id]) FILTER (driver_rated)
