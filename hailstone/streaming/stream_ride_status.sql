SELECT request_id,
       CASE WHEN has_bill THEN 'billed'
            WHEN dropped_off THEN 'completed'
            WHEN pickup_ts IS NOT NULL THEN 'picked_up'
            WHEN driver_id IS NOT NULL THEN 'dispatched'
            WHEN requested THEN 'requested' END AS status,
       client_id, driver_id, amount
FROM ride
WHERE status IS NOT NULL
