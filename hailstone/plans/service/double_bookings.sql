WITH booking AS (
    SELECT *, if(requested_at = requested_at::DATE, pickup_ts, requested_at) AS timed_at FROM ride
)
SELECT later.request_id, earlier.request_id AS earlier_request_id, client_id, source, destination,
       epoch_us(later.timed_at) - epoch_us(earlier.timed_at) AS gap,
       later.amount, earlier.amount AS earlier_amount
FROM booking later JOIN booking earlier USING (client_id, source, destination)
WHERE (earlier.timed_at, earlier.request_id) < (later.timed_at, later.request_id)
  AND gap <= epoch_us(INTERVAL 15 MINUTE)
QUALIFY row_number() OVER (PARTITION BY later.request_id ORDER BY gap, earlier.request_id DESC) = 1
