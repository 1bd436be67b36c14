SELECT driver_id AS driver, start::VARCHAR AS start, driving,
       (SELECT coalesce(sum(gap), 0)::BIGINT
        FROM pause
        WHERE pause.driver_id = run.driver_id AND day - run.start BETWEEN 0 AND 2) AS breaks
FROM long_window run SEMI JOIN short_pause USING (driver_id)
