WITH visit AS (SELECT DISTINCT client_id, request_month AS month, true AS came FROM completed),
present AS (SELECT max(request_month) AS open_month FROM ride),
due AS (
    SELECT client_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS expected
    FROM visit
    WHERE visit.month < (FROM present)
),
debut AS (SELECT client_id, min(month) AS first_month FROM visit GROUP BY client_id)
SELECT month,
       count(came) AS active,
       count(*) FILTER (month = first_month) AS new,
       count(*) FILTER (came AND expected) AS retained,
       count(*) FILTER (month > first_month AND expected IS NULL) AS returned,
       if(month < (FROM present), count(*) FILTER (came IS NULL), NULL) AS lost
FROM visit FULL JOIN due USING (client_id, month) JOIN debut USING (client_id)
GROUP BY month
