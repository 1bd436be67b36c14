SELECT client_id, avg(driver_rating::BIGINT - client_rating) AS difference, count(*) AS count
FROM ride
WHERE driver_rating IS NOT NULL AND client_rating IS NOT NULL
GROUP BY ALL
