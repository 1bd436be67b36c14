SELECT request_month AS month, count(*) AS requests, count(driver_id) AS dispatched,
       count(pickup_ts) AS picked_up, count(dropoff_ts) AS completed,
       count(*) FILTER (has_bill) AS billed,
       count(*) FILTER (driver_rated) AS driver_rated,
       count(*) FILTER (client_rated) AS client_rated,
       count(dropoff_ts) / count(*) AS completion_rate
FROM ride
WHERE requested
GROUP BY request_month
