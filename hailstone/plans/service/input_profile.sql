WITH cell AS (
    SELECT 'client' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM client)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'driver', * FROM (SELECT COLUMNS(*)::VARCHAR FROM driver)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'place', 'name', name FROM place
    UNION ALL SELECT 'place', 'location.lon', if(location.lon = 0, 0, location.lon) FROM place
    UNION ALL SELECT 'place', 'location.lat', if(location.lat = 0, 0, location.lat) FROM place
    UNION ALL SELECT 'request', * FROM (SELECT COLUMNS(*)::VARCHAR FROM request)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dispatch', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dispatch)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'pickup', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pickup)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dropoff', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dropoff)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'billed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM billed)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'driverrating', * FROM (SELECT COLUMNS(*)::VARCHAR FROM driverrating)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'clientrating', * FROM (SELECT COLUMNS(*)::VARCHAR FROM clientrating)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
declared (table_name, column_names) AS (
    VALUES ('client', ['client_id', 'firstname', 'surname', 'email']),
           ('driver', ['driver_id', 'trained']),
           ('place', ['name', 'location.lon', 'location.lat']),
           ('request', ['request_id', 'client_id', 'datetime', 'source', 'destination']),
           ('dispatch', ['request_id', 'driver_id']),
           ('pickup', ['request_id', 'datetime']),
           ('dropoff', ['request_id', 'datetime']),
           ('billed', ['request_id', 'amount']),
           ('driverrating', ['request_id', 'rating']),
           ('clientrating', ['request_id', 'rating'])
)
SELECT table_name, column_name, count(cell.column_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM declared)
LEFT JOIN cell USING (table_name, column_name)
GROUP BY table_name, column_name
