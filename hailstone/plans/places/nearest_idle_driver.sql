WITH sound AS (SELECT * FROM trip WHERE duration >= 0),
unserved AS (
    SELECT request_id, source, requested_at
    FROM ride
    WHERE driver_id IS NULL AND source IN (SELECT name FROM globe WHERE x IS NOT NULL)
),
recent AS MATERIALIZED (
    SELECT u.request_id, u.source, u.requested_at,
           t.driver_id, t.destination, t.dropoff_ts, t.request_id AS trip_id
    FROM unserved u
    JOIN sound t ON t.dropoff_ts BETWEEN u.requested_at - INTERVAL 30 MINUTE AND u.requested_at
),
idle AS (
    SELECT request_id, driver_id, miles
    FROM recent JOIN distance USING (source, destination)
    WHERE miles <= 5 AND trip_id = (
        SELECT arg_max(t.request_id, (t.dropoff_ts, t.request_id))
        FROM sound t
        WHERE t.driver_id = recent.driver_id AND t.pickup_ts <= recent.requested_at
    )
)
SELECT request_id, count(driver_id) AS idle_drivers,
       first(driver_id ORDER BY miles, driver_id) AS driver_id, min(miles) AS miles
FROM unserved LEFT JOIN idle USING (request_id)
GROUP BY request_id
