SELECT client_id, billed AS billed_before, nullif(rides_year, 0) AS rides_year,
       nullif(rides_next, 0) AS rides_next
FROM client_period
