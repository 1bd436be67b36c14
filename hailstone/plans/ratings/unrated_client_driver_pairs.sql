SELECT client_id, driver_id, count(*) AS requests, max(requested_at) AS last_request
FROM ride
WHERE requested
GROUP BY ALL
HAVING count(*) FILTER (driver_rated) = 0
