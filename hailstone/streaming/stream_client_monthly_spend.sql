SELECT client_id, request_month AS month, count(*) AS fares, sum(amount)::DECIMAL(22, 2) AS total
FROM completed
WHERE amount IS NOT NULL
GROUP BY ALL
