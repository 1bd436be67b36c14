WITH month_fares AS (
    SELECT request_month, sum(amount) FILTER (dropped_off) AS billings,
           count(amount) FILTER (dropped_off) AS fares
    FROM ride
    WHERE requested
    GROUP BY request_month
)
SELECT client_id, strftime(request_month, '%Y %-m') AS month,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total,
       if(sum(amount) * fares >= billings, 'at or above', 'below') AS comparison
FROM (SELECT * FROM client, month_fares) LEFT JOIN completed USING (client_id, request_month)
GROUP BY client_id, request_month, billings, fares
