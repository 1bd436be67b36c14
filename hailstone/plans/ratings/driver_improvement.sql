SELECT trained AS type, count(driver.driver_id) AS count, avg(early) AS early, avg(late) AS late
FROM early_late LEFT JOIN driver USING (driver_id)
GROUP BY ALL
