SELECT year(requested_at)::INT AS year, count(*) AS rides, count(DISTINCT client_id) AS clients,
       sum(amount)::DECIMAL(22, 2) AS billings
FROM completed
GROUP BY ALL
