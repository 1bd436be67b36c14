SELECT driver_id, a.request_id, b.request_id AS other_request_id,
       epoch_us(least(a.dropoff_ts, b.dropoff_ts)) - epoch_us(greatest(a.pickup_ts, b.pickup_ts))
           AS overlap
FROM trip a JOIN trip b USING (driver_id)
WHERE a.request_id < b.request_id AND overlap > 0
