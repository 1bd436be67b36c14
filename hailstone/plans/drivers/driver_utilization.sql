SELECT driver_id, date_trunc('month', pickup_ts)::DATE AS month, count(*) AS trips,
       count(*) FILTER (since IS NULL OR since > epoch_us(INTERVAL 4 HOUR)) AS shifts,
       sum(if(since < 0, greatest(duration + since, 0), duration))::BIGINT AS occupied,
       sum(if(since BETWEEN 0 AND epoch_us(INTERVAL 4 HOUR), since, 0))::BIGINT AS waiting,
       occupied / nullif(occupied + waiting, 0) AS utilization
FROM (
    SELECT *, epoch_us(pickup_ts) - max(epoch_us(dropoff_ts)) OVER (
        PARTITION BY driver_id ORDER BY pickup_ts, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS since
    FROM trip
    WHERE duration >= 0
)
GROUP BY driver_id, month
