WITH touch AS (SELECT source AS name, * FROM ride UNION SELECT destination, * FROM ride)
SELECT name, count(*) FILTER (source = name) AS departures,
       count(*) FILTER (destination = name) AS arrivals,
       count(request_id) AS requests, count(DISTINCT client_id) AS clients
FROM place LEFT JOIN touch USING (name)
GROUP BY name
