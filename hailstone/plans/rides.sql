-- Relations that every plain SQL statement may use.
WITH
ride AS (
    SELECT request_id, client_id, r.datetime AS requested_at, source, destination, driver_id,
           p.datetime AS pickup_ts, o.datetime AS dropoff_ts, amount,
           given.rating AS driver_rating, received.rating AS client_rating,
           r.datetime IS NOT NULL AS requested,
           o.datetime IS NOT NULL AS dropped_off,
           b.request_id IS NOT NULL AS has_bill,
           given.request_id IS NOT NULL AS driver_rated,
           received.request_id IS NOT NULL AS client_rated,
           date_trunc('month', r.datetime)::DATE AS request_month
    FROM (SELECT DISTINCT * FROM request) r
    FULL JOIN (SELECT DISTINCT * FROM dispatch) d USING (request_id)
    FULL JOIN (SELECT DISTINCT * FROM pickup) p USING (request_id)
    FULL JOIN (SELECT DISTINCT * FROM dropoff) o USING (request_id)
    FULL JOIN (SELECT DISTINCT * FROM billed) b USING (request_id)
    FULL JOIN (SELECT DISTINCT * FROM driverrating) given USING (request_id)
    FULL JOIN (SELECT DISTINCT * FROM clientrating) received USING (request_id)
),
completed AS (SELECT * FROM ride WHERE requested AND dropped_off),
driven AS (SELECT * FROM completed WHERE driver_id IS NOT NULL),
trip AS (
    SELECT *, epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS duration
    FROM ride
    WHERE driver_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropped_off
),
driver_day AS (
    SELECT driver_id, dropoff_ts::DATE AS day, sum(duration)::BIGINT AS driving
    FROM trip
    GROUP BY ALL
),
long_day AS (SELECT * FROM driver_day WHERE driving > epoch_us(INTERVAL 12 HOUR)),
long_window AS (
    SELECT opening.driver_id, opening.day AS start, sum(member.driving)::BIGINT AS driving,
           list(member.driving ORDER BY member.day) AS totals
    FROM long_day opening
    JOIN long_day member
      ON member.driver_id = opening.driver_id AND member.day - opening.day BETWEEN 0 AND 2
    GROUP BY ALL
    HAVING count(*) = 3
),
pause AS (
    SELECT request_id, driver_id, dropoff_ts::DATE AS day,
           (SELECT epoch_us(min(other.pickup_ts))
            FROM trip other
            WHERE other.driver_id = trip.driver_id
              AND other.pickup_ts::DATE = trip.dropoff_ts::DATE
              AND other.pickup_ts >= trip.dropoff_ts
              AND other.request_id <> trip.request_id) - epoch_us(dropoff_ts) AS gap
    FROM trip
),
short_pause AS (SELECT * FROM pause WHERE gap <= epoch_us(INTERVAL 15 MINUTE)),
-- Places as points on the unit sphere; a distance is the arc over the chord between two of them.
globe AS (
    SELECT name, cos(lat) * cos(lon) AS x, cos(lat) * sin(lon) AS y, sin(lat) AS z
    FROM (
        SELECT name,
               if(isfinite(location.lon), radians(location.lon), NULL) AS lon,
               if(isfinite(location.lat), radians(location.lat), NULL) AS lat
        FROM place
    )
),
distance AS (
    SELECT a.name AS source, b.name AS destination,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS chord,
           2 * 3958.747716 * asin(if(chord > 2, 1, chord / 2)) AS miles
    FROM globe a, globe b
),
client_year AS (
    SELECT client_id, year::VARCHAR AS year,
           (SELECT count(*)
            FROM completed c
            WHERE c.client_id = client.client_id AND year(c.requested_at) = years.year) AS rides
    FROM client, (SELECT DISTINCT year(datetime) AS year FROM dropoff) years
),
client_period AS (
    SELECT client_id,
           concat_ws(' ', firstname, surname) AS name,
           coalesce(email, 'unknown') AS email,
           (sum(amount) FILTER (year(requested_at) < 2014))::DECIMAL(22, 2) AS billed,
           count(*) FILTER (has_bill AND year(requested_at) = 2014) AS rides_year,
           count(*) FILTER (has_bill AND year(requested_at) = 2015) AS rides_next
    FROM client LEFT JOIN ride USING (client_id)
    GROUP BY ALL
),
rating_counts AS (
    SELECT driver_id,
           nullif(count(*) FILTER (driver_rating = 5), 0) AS r5,
           nullif(count(*) FILTER (driver_rating = 4), 0) AS r4,
           nullif(count(*) FILTER (driver_rating = 3), 0) AS r3,
           nullif(count(*) FILTER (driver_rating = 2), 0) AS r2,
           nullif(count(*) FILTER (driver_rating = 1), 0) AS r1,
           nullif(count(*) FILTER (driver_rating = 0), 0) AS r0
    FROM ride
    WHERE driver_id IS NOT NULL AND driver_rating BETWEEN 0 AND 5
    GROUP BY driver_id
),
early_period AS (
    SELECT driver_id, min(requested_at)::DATE + 4 AS cutoff
    FROM driven
    GROUP BY driver_id
    HAVING min(requested_at)::DATE < max(requested_at)::DATE
),
early_late AS (
    SELECT driver_id,
           avg(driver_rating) FILTER (requested_at < cutoff) AS early,
           avg(driver_rating) FILTER (requested_at > cutoff) AS late
    FROM driven JOIN early_period USING (driver_id)
    WHERE driver_rated AND requested_at <> cutoff
    GROUP BY driver_id
)
