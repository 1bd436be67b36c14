WITH timed AS (SELECT * FROM completed WHERE pickup_ts IS NOT NULL)
SELECT name, hour::INTEGER AS hour, coalesce(leaving, 0) AS departures,
       coalesce(coming, 0) AS arrivals, arrivals - departures AS surplus
FROM (SELECT source, hour(pickup_ts), count(*) FROM timed GROUP BY ALL) l(name, hour, leaving)
FULL JOIN (SELECT destination, hour(dropoff_ts), count(*) FROM timed GROUP BY ALL)
    c(name, hour, coming) USING (name, hour)
WHERE name IN (SELECT name FROM place)
