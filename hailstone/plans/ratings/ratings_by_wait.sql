WITH booked AS (
    SELECT *, CASE WHEN requested_at = requested_at::DATE THEN 'phone'
                   WHEN pickup_ts >= requested_at + INTERVAL 6 HOUR THEN 'advance'
                   ELSE 'immediate' END AS booking
    FROM ride
    WHERE pickup_ts >= requested_at AND driver_rating BETWEEN 0 AND 5
)
SELECT booking,
       (SELECT max(start)
        FROM unnest([0, 5, 10, 15, 20, 30, 60]) bands (start)
        WHERE requested_at + to_minutes(start) <= pickup_ts
          AND booking = 'immediate') AS from_minutes,
       count(*) AS ratings, avg(driver_rating) AS mean_rating,
       count(*) FILTER (driver_rating = 5) / count(*) AS top_share
FROM booked
GROUP BY 1, 2
