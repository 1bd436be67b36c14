SELECT source, destination, count(*) AS requests
FROM ride
WHERE source IS NOT NULL AND destination IS NOT NULL
GROUP BY source, destination
QUALIFY requests * 1000 >= sum(requests) OVER ()
