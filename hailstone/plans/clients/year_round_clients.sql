SELECT client_id, year(requested_at)::INT AS year, count(*) AS rides,
       list_min(map_values(histogram(request_month)))::BIGINT AS fewest_in_a_month
FROM completed
GROUP BY 1, 2
HAVING count(DISTINCT request_month) = 12
