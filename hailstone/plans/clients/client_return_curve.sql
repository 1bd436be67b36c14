WITH
absence AS (
    SELECT lead(day) OVER (PARTITION BY client_id ORDER BY day) - day AS lasted,
           max(day) OVER () - day AS seen
    FROM (SELECT DISTINCT client_id, requested_at::DATE AS day FROM completed)
),
step AS (
    SELECT lasted::INTEGER AS idle_days,
           (SELECT count(*) FROM absence a WHERE coalesce(a.lasted, a.seen) >= absence.lasted)
               AS pauses,
           count(*) AS returned
    FROM absence
    WHERE lasted IS NOT NULL
    GROUP BY lasted
)
SELECT *, 1 - product(1 - returned / pauses) OVER (ORDER BY idle_days) AS returned_share FROM step
