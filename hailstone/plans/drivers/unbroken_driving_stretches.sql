WITH sound AS (SELECT * FROM trip WHERE duration >= 0),
opening AS (
    SELECT DISTINCT driver_id, pickup_ts AS start_ts
    FROM sound
    WHERE NOT EXISTS (
        FROM sound earlier
        WHERE earlier.driver_id = sound.driver_id
          AND earlier.pickup_ts < sound.pickup_ts
          AND earlier.dropoff_ts + INTERVAL 15 MINUTE >= sound.pickup_ts
    )
)
SELECT sound.driver_id, start_ts, max(dropoff_ts) AS end_ts, count(*) AS trips,
       sum(duration)::BIGINT AS driving
FROM sound ASOF JOIN opening ON sound.driver_id = opening.driver_id AND pickup_ts >= start_ts
GROUP BY ALL
