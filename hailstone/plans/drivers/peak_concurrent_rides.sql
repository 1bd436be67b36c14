WITH timed AS (SELECT * FROM ride WHERE dropoff_ts > pickup_ts),
moment AS (
    SELECT own.request_id, own.pickup_ts, count(*) AS under_way
    FROM timed own
    JOIN timed other ON other.pickup_ts <= own.pickup_ts AND own.pickup_ts < other.dropoff_ts
    GROUP BY ALL
)
SELECT pickup_ts::DATE AS day, count(*) AS rides, max(under_way) AS peak,
       first(pickup_ts ORDER BY under_way DESC, pickup_ts) AS peak_at
FROM moment
GROUP BY day
