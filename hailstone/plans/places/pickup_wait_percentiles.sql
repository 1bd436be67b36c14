WITH queue AS (
    SELECT name, list_sort(list(epoch_us(pickup_ts) - epoch_us(requested_at))) AS sorted
    FROM ride JOIN place ON name = source
    WHERE pickup_ts >= requested_at
    GROUP BY name
)
SELECT name, len(sorted) AS waits, sorted[ceil(waits / 2)::BIGINT] AS median_wait,
       sorted[ceil(9 * waits / 10)::BIGINT] AS p90_wait, sorted[-1] AS max_wait
FROM queue
