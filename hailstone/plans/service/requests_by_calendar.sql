SELECT grain, period, count(*) AS requests, count(DISTINCT client_id) AS clients,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM (
    SELECT client_id, requested_at,
           strftime(requested_at, '%Y') AS year, strftime(requested_at, '%Y-%m') AS month,
           strftime(requested_at, '%Y-%m-%d') AS day, strftime(requested_at, '%m') AS month_of_year
    FROM ride
    WHERE requested
) UNPIVOT (period FOR grain IN (year, month, day, month_of_year))
GROUP BY ALL
