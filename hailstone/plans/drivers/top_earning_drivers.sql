SELECT request_month AS month, driver_id, sum(amount)::DECIMAL(22, 2) AS billings,
       (dense_rank() OVER (PARTITION BY request_month ORDER BY sum(amount) DESC))::INT AS level
FROM driven
WHERE amount IS NOT NULL
GROUP BY request_month, driver_id
QUALIFY level <= 3
