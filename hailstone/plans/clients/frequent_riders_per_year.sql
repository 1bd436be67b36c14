SELECT client_id, year, rides
FROM client_year
QUALIFY dense_rank() OVER (PARTITION BY year ORDER BY rides) <= 3
     OR dense_rank() OVER (PARTITION BY year ORDER BY rides DESC) <= 3
