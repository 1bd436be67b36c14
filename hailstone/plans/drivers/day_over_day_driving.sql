SELECT today.*, yesterday.driving AS day_before, last_week.driving AS week_before,
       today.driving - yesterday.driving AS increase
FROM driver_day today
LEFT JOIN driver_day yesterday
  ON yesterday.driver_id = today.driver_id AND yesterday.day = today.day - 1
LEFT JOIN driver_day last_week
  ON last_week.driver_id = today.driver_id AND last_week.day = today.day - 7
