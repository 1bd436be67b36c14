SELECT driver_id, strftime(requested_at, '%m') AS month, sum(miles) AS mileage,
       sum(amount)::DECIMAL(22, 2) AS billings
FROM driven JOIN distance USING (source, destination)
WHERE year(requested_at) = 2014
GROUP BY ALL
