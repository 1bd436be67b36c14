SELECT driver_id,
       (SELECT count(*) FROM trip t WHERE t.driver_id = d.driver_id) AS trips,
       (SELECT count(*) FROM driver_day t WHERE t.driver_id = d.driver_id) AS driving_days,
       (SELECT count(*) FROM long_window t WHERE t.driver_id = d.driver_id) AS long_windows,
       (SELECT count(gap) FROM pause t WHERE t.driver_id = d.driver_id) AS breaks,
       (SELECT count(*) FROM short_pause t WHERE t.driver_id = d.driver_id) AS short_breaks,
       (SELECT count(*)
        FROM driven t JOIN place a ON a.name = source JOIN place b ON b.name = destination
        WHERE t.driver_id = d.driver_id) AS routed_rides,
       cutoff, early, late
FROM driver d LEFT JOIN early_period USING (driver_id) LEFT JOIN early_late USING (driver_id)
