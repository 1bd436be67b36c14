SELECT request_id, 'unbilled' AS status, dropoff_ts, amount
FROM ride WHERE dropped_off AND NOT has_bill
UNION ALL
SELECT request_id, 'no_dropoff', dropoff_ts, amount FROM ride WHERE has_bill AND NOT dropped_off
UNION ALL
SELECT request_id, 'no_amount', dropoff_ts, amount
FROM ride WHERE has_bill AND dropped_off AND amount IS NULL
