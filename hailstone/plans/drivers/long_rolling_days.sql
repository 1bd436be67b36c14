WITH lasting AS (
    SELECT driver_id, request_id, dropoff_ts::DATE AS day,
           epoch_us(pickup_ts) AS since, epoch_us(dropoff_ts) AS until
    FROM trip
    WHERE duration > 0
),
-- The part of each trip that no earlier one covers.
piece AS (
    SELECT driver_id, until, greatest(since, max(until) OVER earlier) AS fresh
    FROM lasting
    WINDOW earlier AS (
        PARTITION BY driver_id ORDER BY since, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY fresh < until
),
last_day AS (
    SELECT driver_id, request_id, day,
           sum(least(piece.until, lasting.until) - greatest(fresh, lasting.until - 86400000000))
               AS covered
    FROM lasting JOIN piece USING (driver_id)
    WHERE fresh < lasting.until AND piece.until > lasting.until - 86400000000
    GROUP BY ALL
)
SELECT driver_id, day, max(covered)::BIGINT AS driving
FROM last_day
GROUP BY ALL
HAVING driving > epoch_us(INTERVAL 12 HOUR)
