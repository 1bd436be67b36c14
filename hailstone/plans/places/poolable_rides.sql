WITH near AS MATERIALIZED (SELECT source, destination FROM distance WHERE miles <= 1),
located AS MATERIALIZED (
    SELECT request_id, source, destination, epoch_us(pickup_ts) AS instant
    FROM completed
    WHERE pickup_ts IS NOT NULL
      AND source IN (SELECT source FROM near) AND destination IN (SELECT source FROM near)
),
matched AS (
    SELECT a.request_id, b.request_id AS partner_id, abs(a.instant - b.instant) AS gap
    FROM located a
    JOIN near starts ON starts.source = a.source
    JOIN near ends ON ends.source = a.destination
    JOIN located b ON b.source = starts.destination AND b.destination = ends.destination
    WHERE a.request_id <> b.request_id AND gap <= epoch_us(INTERVAL 15 MINUTE)
)
SELECT request_id, count(partner_id) AS matches,
       first(partner_id ORDER BY gap, partner_id) AS partner_id, min(gap) AS gap
FROM located LEFT JOIN matched USING (request_id)
GROUP BY request_id
