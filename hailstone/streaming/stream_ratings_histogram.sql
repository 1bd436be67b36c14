SELECT driver_id, r5, r4, r3, r2, r1, r0 FROM rating_counts
