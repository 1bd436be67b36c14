SELECT coalesce(strftime(requested_at, '%Y %-m'), ' ') AS month, avg(amount) AS avg_fare
FROM ride
WHERE dropped_off
GROUP BY ALL
