SELECT source, sum(now_billed - then_billed)::DECIMAL(22, 2) AS increase,
       sum(if(then_rides = 0, now_billed, 0))::DECIMAL(22, 2) AS new_routes,
       sum(if(now_rides = 0, -then_billed, 0))::DECIMAL(22, 2) AS lost_routes,
       sum(if(kept, (now_rides - then_rides) * then_billed / then_rides, 0)) AS volume,
       sum(if(kept, now_rides * (now_billed / now_rides - then_billed / then_rides), 0)) AS price
FROM (
    SELECT source, destination,
           count(*) FILTER (year(requested_at) = 2014) AS then_rides,
           count(*) FILTER (year(requested_at) = 2015) AS now_rides,
           coalesce(sum(amount) FILTER (year(requested_at) = 2014), 0) AS then_billed,
           coalesce(sum(amount) FILTER (year(requested_at) = 2015), 0) AS now_billed,
           then_rides > 0 AND now_rides > 0 AS kept
    FROM completed
    WHERE year(requested_at) IN (2014, 2015)
    GROUP BY source, destination
)
GROUP BY source
