SELECT request_id, driver_id, miles, epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS duration,
       miles / (nullif(duration, 0) / 3.6e9) AS mph
FROM completed JOIN distance USING (source, destination)
WHERE mph > 100 OR (duration = 0 AND miles > 0)
