SELECT driver_id, day, gap FROM short_pause
