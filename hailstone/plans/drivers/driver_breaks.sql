SELECT request_id, driver_id, day, gap FROM pause WHERE gap IS NOT NULL
