SELECT count(*) AS rides, count(DISTINCT client_id) AS clients,
       min(requested_at) AS first_request, max(requested_at) AS last_request,
       count(amount) AS fares, sum(amount)::DECIMAL(22, 2) AS billings,
       min(amount) AS min_fare, max(amount) AS max_fare, avg(amount) AS avg_fare
FROM completed
