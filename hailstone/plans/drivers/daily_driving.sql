SELECT driver_id, day, driving FROM driver_day
