WITH
of_client AS (
    SELECT own.request_id, own.client_id, own.driver_id,
           count(past.request_id) AS client_rides,
           coalesce(sum(past.amount), 0)::DECIMAL(22, 2) AS client_spend,
           avg(past.client_rating) FILTER (past.client_rating BETWEEN 0 AND 5) AS client_rating
    FROM ride own
    LEFT JOIN completed past
      ON past.client_id = own.client_id AND past.request_id <> own.request_id
     AND past.dropoff_ts < own.requested_at
     AND past.dropoff_ts >= own.requested_at - INTERVAL 365 DAY
    WHERE own.requested
    GROUP BY ALL
),
of_driver AS (
    SELECT own.request_id,
           count(past.request_id) AS driver_rides,
           avg(past.driver_rating) FILTER (past.driver_rating BETWEEN 0 AND 5) AS driver_rating
    FROM ride own
    LEFT JOIN completed past
      ON past.driver_id = own.driver_id AND past.request_id <> own.request_id
     AND past.dropoff_ts < own.requested_at
     AND past.dropoff_ts >= own.requested_at - INTERVAL 365 DAY
    WHERE own.driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM of_client LEFT JOIN of_driver USING (request_id)
