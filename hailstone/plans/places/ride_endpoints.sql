SELECT request_id, requested_at AS datetime,
       source, a.location.lon AS source_lon, a.location.lat AS source_lat,
       destination, b.location.lon AS destination_lon, b.location.lat AS destination_lat,
       driver_id, amount
FROM driven JOIN place a ON a.name = source JOIN place b ON b.name = destination
