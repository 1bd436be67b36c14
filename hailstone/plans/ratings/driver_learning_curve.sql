WITH debut AS (SELECT driver_id, min(requested_at)::DATE AS first_day FROM driven GROUP BY ALL),
driver_week AS (
    SELECT driver_id, ((requested_at::DATE - first_day) // 7)::INT AS week,
           count(*) AS ratings, avg(driver_rating) AS mean_rating
    FROM driven JOIN debut USING (driver_id)
    WHERE driver_rating IS NOT NULL
    GROUP BY ALL
)
SELECT trained, week, count(*) AS drivers, sum(ratings)::BIGINT AS ratings,
       avg(mean_rating) AS mean_rating
FROM driver_week LEFT JOIN driver USING (driver_id)
GROUP BY ALL
