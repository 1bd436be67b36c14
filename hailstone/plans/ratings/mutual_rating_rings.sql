WITH RECURSIVE link AS (
    SELECT client_id, driver_id
    FROM ride
    WHERE requested AND driver_id IS NOT NULL AND driver_rating = 5 AND client_rating = 5
    GROUP BY ALL
    HAVING count(*) >= 2
),
step (role, member_id, next_role, next_id) AS (
    SELECT 'client', client_id, 'driver', driver_id FROM link
    UNION ALL
    SELECT 'driver', driver_id, 'client', client_id FROM link
),
reach (role, member_id, origin) AS (
    SELECT 'driver', driver_id, driver_id FROM link
    UNION
    SELECT next_role, next_id, origin FROM reach JOIN step USING (role, member_id)
)
SELECT role, member_id, min(origin) AS ring_id,
       count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reach
GROUP BY role, member_id
