WITH
paying AS (
    SELECT client_id, year(requested_at)::INTEGER AS year, sum(amount) AS total
    FROM completed
    GROUP BY ALL
    HAVING total > 0
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY total) - 1 AS below,
           count(*) OVER (PARTITION BY year) AS all_clients,
           sum(total) OVER (PARTITION BY year) AS all_spend
    FROM paying
)
SELECT year, (10 * below // all_clients + 1)::INTEGER AS decile, count(*) AS clients,
       min(total)::DECIMAL(22, 2) AS least_total, sum(total)::DECIMAL(22, 2) AS spend,
       sum(total / all_spend) AS share
FROM ranked
GROUP BY ALL
