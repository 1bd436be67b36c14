SELECT driver_id, request_id, pickup_ts, dropoff_ts, duration FROM trip
