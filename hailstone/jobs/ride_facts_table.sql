SELECT request_id, client_id, requested_at, year(requested_at)::INT AS year, source, destination,
       driver_id, pickup_ts, dropoff_ts, amount, driver_rating, client_rating,
       CASE WHEN dropped_off THEN 'completed'
            WHEN pickup_ts IS NOT NULL THEN 'picked_up'
            WHEN driver_id IS NOT NULL THEN 'dispatched'
            ELSE 'requested' END AS status
FROM ride
WHERE requested
