SELECT * FROM rating_counts SEMI JOIN driver USING (driver_id) WHERE r5 > 0
