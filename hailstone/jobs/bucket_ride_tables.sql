SELECT table_name, rows_written
FROM (
    SELECT 'client', count(DISTINCT client_id) FROM client
    UNION ALL SELECT 'driver', count(DISTINCT driver_id) FROM driver
    UNION ALL SELECT 'place', count(DISTINCT name) FROM place
    UNION ALL SELECT 'request', count(DISTINCT request_id) FROM request
    UNION ALL SELECT 'dispatch', count(DISTINCT request_id) FROM dispatch
    UNION ALL SELECT 'pickup', count(DISTINCT request_id) FROM pickup
    UNION ALL SELECT 'dropoff', count(DISTINCT request_id) FROM dropoff
    UNION ALL SELECT 'billed', count(DISTINCT request_id) FROM billed
    UNION ALL SELECT 'driverrating', count(DISTINCT request_id) FROM driverrating
    UNION ALL SELECT 'clientrating', count(DISTINCT request_id) FROM clientrating
) counts (table_name, rows_written)
