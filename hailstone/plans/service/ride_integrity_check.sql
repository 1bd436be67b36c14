SELECT request_id, problem
FROM (
    SELECT request_id,
           NOT requested AS no_request,
           requested AND client_id NOT IN (SELECT client_id FROM client) AS unknown_client,
           driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM driver)
               AS unknown_driver,
           requested AND (
               source IN (SELECT name FROM place) AND destination IN (SELECT name FROM place)
           ) IS NOT TRUE AS unknown_place,
           driver_id IS NULL AND coalesce(pickup_ts, dropoff_ts) IS NOT NULL AS no_dispatch,
           dropped_off AND pickup_ts IS NULL AS no_pickup,
           pickup_ts < requested_at AS pickup_before_request,
           dropoff_ts < pickup_ts AS dropoff_before_pickup,
           has_bill AND amount IS NULL AS no_amount,
           driver_rated AND (driver_rating BETWEEN 0 AND 5) IS NOT TRUE
               OR client_rated AND (client_rating BETWEEN 0 AND 5) IS NOT TRUE AS bad_rating
    FROM ride
) UNPIVOT (applies FOR problem IN (* EXCLUDE (request_id)))
WHERE applies
