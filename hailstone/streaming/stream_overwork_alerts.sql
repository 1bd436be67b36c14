SELECT driver_id, start, driving FROM long_window
