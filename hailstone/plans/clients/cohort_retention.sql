WITH member AS (SELECT client_id, min(request_month) AS cohort FROM completed GROUP BY client_id),
cell AS (
    SELECT cohort, cohort_size,
           unnest(generate_series(
               0, date_diff('month', cohort, (SELECT max(request_month) FROM completed))
           ))::INT AS months_since
    FROM (SELECT cohort, count(*) AS cohort_size FROM member GROUP BY cohort)
),
visit AS (
    SELECT client_id, cohort, date_diff('month', cohort, request_month) AS months_since
    FROM completed JOIN member USING (client_id)
)
SELECT cohort, months_since, cohort_size, count(DISTINCT client_id) AS active_clients,
       active_clients / cohort_size AS retention
FROM cell LEFT JOIN visit USING (cohort, months_since)
GROUP BY 1, 2, 3
