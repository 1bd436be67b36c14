SELECT client_id, avg(driver_rating) - avg(client_rating) AS difference,
       count(client_rating) AS count
FROM ride
WHERE client_rated
GROUP BY ALL
