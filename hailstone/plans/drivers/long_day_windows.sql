SELECT driver_id, start, totals[1] AS first_driving, totals[2] AS second_driving,
       totals[3] AS third_driving
FROM long_window
