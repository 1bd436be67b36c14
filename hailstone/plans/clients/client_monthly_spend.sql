SELECT DISTINCT client_id,
       coalesce(strftime(requested_at, '%Y %-m'), ' ') AS month,
       (sum(amount) OVER own)::DECIMAL(22, 2) AS total,
       avg(amount) OVER everyone AS avg_fare,
       if(sum(amount) OVER own * count(amount) OVER everyone >= sum(amount) OVER everyone,
          'at or above', 'below') AS comparison
FROM ride
WHERE dropped_off
WINDOW own AS (PARTITION BY request_month, client_id), everyone AS (PARTITION BY request_month)
