WITH opening AS (
    SELECT driver_id, day AS first_day FROM long_day
    EXCEPT
    SELECT driver_id, day + 1 FROM long_day
)
SELECT long_day.driver_id, first_day, max(day) AS last_day, count(*) AS days,
       sum(driving)::BIGINT AS driving
FROM long_day ASOF JOIN opening ON long_day.driver_id = opening.driver_id AND day >= first_day
GROUP BY ALL
