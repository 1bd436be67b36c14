WITH sound AS (SELECT * FROM trip WHERE duration >= 0),
rested AS (
    SELECT DISTINCT driver_id, pickup_ts AS start_ts,
           epoch_us(pickup_ts) - (
               SELECT epoch_us(max(earlier.dropoff_ts))
               FROM sound earlier
               WHERE earlier.driver_id = sound.driver_id AND earlier.pickup_ts < sound.pickup_ts
           ) AS rest
    FROM sound
),
opening AS (SELECT * FROM rested WHERE rest IS NULL OR rest > epoch_us(INTERVAL 4 HOUR)),
shift AS (
    SELECT sound.driver_id, start_ts, max(dropoff_ts) AS end_ts, rest
    FROM sound ASOF JOIN opening ON sound.driver_id = opening.driver_id AND pickup_ts >= start_ts
    GROUP BY ALL
)
SELECT *, CASE WHEN rest < epoch_us(INTERVAL 8 HOUR) THEN 'short_rest'
               WHEN end_ts > start_ts + INTERVAL 16 HOUR THEN 'long_shift' END AS reason
FROM shift
WHERE reason IS NOT NULL
