WITH favourite AS (
    SELECT client_id, destination AS top_destination
    FROM completed
    WHERE destination IS NOT NULL
    GROUP BY client_id, destination
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, destination) = 1
)
SELECT client_id,
       count(request_id) AS requests,
       count(*) FILTER (dropped_off) AS rides,
       coalesce(sum(amount) FILTER (dropped_off), 0)::DECIMAL(22, 2) AS spend,
       min(requested_at) FILTER (dropped_off) AS first_ride,
       max(requested_at) FILTER (dropped_off) AS last_ride,
       top_destination
FROM client LEFT JOIN ride USING (client_id) LEFT JOIN favourite USING (client_id)
GROUP BY client_id, top_destination
