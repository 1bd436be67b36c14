WITH calendar AS (
    SELECT unnest(generate_series(min(request_month), max(request_month), INTERVAL 1 MONTH)) AS day
    FROM ride
)
SELECT name, strftime(day, '%Y-%m') AS month, count(request_id) AS requests
FROM (SELECT * FROM place, calendar) LEFT JOIN ride ON source = name AND request_month = day
GROUP BY ALL
