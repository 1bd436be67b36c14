WITH move AS (
    SELECT driver_id, lead(request_id) OVER shift AS next_trip,
           trip.destination AS source, lead(trip.source) OVER shift AS destination
    FROM trip
    WHERE requested
    WINDOW shift AS (PARTITION BY driver_id, pickup_ts::DATE ORDER BY pickup_ts, request_id)
)
SELECT driver_id, count(*) AS trips, count(next_trip) AS moves, count(miles) AS measured_moves,
       coalesce(sum(miles), 0) AS empty_miles
FROM move LEFT JOIN distance USING (source, destination)
GROUP BY driver_id
