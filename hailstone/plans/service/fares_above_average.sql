SELECT request_id, amount, avg(amount) OVER () AS mean_amount
FROM ride
QUALIFY amount::DECIMAL(38, 2) * count(amount) OVER () > sum(amount) OVER ()
