SELECT driver_id, trained,
       count(request_id) AS dispatched,
       count(dropoff_ts) AS completed,
       count(DISTINCT dropoff_ts::DATE) AS active_days,
       coalesce(sum(epoch_us(dropoff_ts) - epoch_us(pickup_ts)), 0)::BIGINT AS driving,
       coalesce(sum(amount) FILTER (dropped_off), 0)::DECIMAL(22, 2) AS billings,
       avg(driver_rating) AS mean_rating
FROM driver LEFT JOIN ride USING (driver_id)
GROUP BY driver_id, trained
