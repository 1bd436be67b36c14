WITH measured AS (
    SELECT driver_id, year(requested_at) AS year, month(requested_at) AS number, miles, amount
    FROM driven JOIN distance USING (source, destination)
)
SELECT driver_id, printf('%02d', number) AS month,
       coalesce(sum(miles) FILTER (year = 2014), 0) AS mileage_2014,
       coalesce(sum(amount) FILTER (year = 2014), 0)::DECIMAL(22, 2) AS billings_2014,
       coalesce(sum(miles) FILTER (year = 2015), 0) AS mileage_2015,
       coalesce(sum(amount) FILTER (year = 2015), 0)::DECIMAL(22, 2) AS billings_2015,
       (billings_2015 - billings_2014)::DECIMAL(22, 2) AS billings_increase,
       mileage_2015 - mileage_2014 AS mileage_increase
FROM (SELECT driver_id, unnest(generate_series(1, 12)) AS number FROM driver)
LEFT JOIN measured USING (driver_id, number)
GROUP BY driver_id, number
