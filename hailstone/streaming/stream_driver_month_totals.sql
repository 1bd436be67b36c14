SELECT driver_id, request_month AS month, count(*) AS rides,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS billings, max(dropoff_ts) AS last_dropoff
FROM driven
GROUP BY ALL
