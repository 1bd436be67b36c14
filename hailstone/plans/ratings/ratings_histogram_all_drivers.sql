SELECT * EXCLUDE (trained) FROM driver LEFT JOIN rating_counts USING (driver_id)
