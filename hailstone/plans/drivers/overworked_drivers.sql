WITH RECURSIVE choice AS (
    SELECT driver_id, start, driving, start AS day, 0::BIGINT AS breaks FROM long_window
    UNION ALL
    SELECT driver_id, start, driving, day + 1, breaks + gap
    FROM choice LEFT JOIN (SELECT * FROM pause WHERE gap IS NOT NULL) USING (driver_id, day)
    WHERE day < start + 3
)
SELECT driver_id AS driver, start::VARCHAR AS start, driving, breaks
FROM choice JOIN (SELECT driver_id FROM short_pause) USING (driver_id)
WHERE day = start + 3
