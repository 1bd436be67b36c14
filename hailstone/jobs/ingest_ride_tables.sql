SELECT *, rows_read - rows_written AS repeats_dropped
FROM (
    SELECT 'client', count(*), count(DISTINCT client_id) FROM client
    UNION ALL SELECT 'driver', count(*), count(DISTINCT driver_id) FROM driver
    UNION ALL SELECT 'place', count(*), count(DISTINCT name) FROM place
    UNION ALL SELECT 'request', count(*), count(DISTINCT request_id) FROM request
    UNION ALL SELECT 'dispatch', count(*), count(DISTINCT request_id) FROM dispatch
    UNION ALL SELECT 'pickup', count(*), count(DISTINCT request_id) FROM pickup
    UNION ALL SELECT 'dropoff', count(*), count(DISTINCT request_id) FROM dropoff
    UNION ALL SELECT 'billed', count(*), count(DISTINCT request_id) FROM billed
    UNION ALL SELECT 'driverrating', count(*), count(DISTINCT request_id) FROM driverrating
    UNION ALL SELECT 'clientrating', count(*), count(DISTINCT request_id) FROM clientrating
) counts (table_name, rows_read, rows_written)
