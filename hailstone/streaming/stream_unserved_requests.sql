SELECT request_id, client_id, source, requested_at
FROM ride
WHERE requested AND (pickup_ts <= requested_at + INTERVAL 30 MINUTE) IS NOT TRUE
