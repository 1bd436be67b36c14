SELECT source, destination,
       count(*) FILTER (year(requested_at) = 2014) AS rides_2014,
       coalesce(sum(amount) FILTER (year(requested_at) = 2014), 0)::DECIMAL(22, 2) AS billings_2014,
       count(*) FILTER (year(requested_at) = 2015) AS rides_2015,
       coalesce(sum(amount) FILTER (year(requested_at) = 2015), 0)::DECIMAL(22, 2) AS billings_2015,
       rides_2015 - rides_2014 AS rides_increase,
       (billings_2015 - billings_2014)::DECIMAL(22, 2) AS billings_increase
FROM completed
WHERE year(requested_at) IN (2014, 2015)
GROUP BY source, destination
