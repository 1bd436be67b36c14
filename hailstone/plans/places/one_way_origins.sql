SELECT client_id, source, count(*) AS departures
FROM ride
WHERE requested
  AND source NOT IN (SELECT destination FROM request WHERE request.client_id = ride.client_id)
GROUP BY ALL
