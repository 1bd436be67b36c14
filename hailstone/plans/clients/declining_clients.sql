SELECT client_id, name, email, billed, rides_year - rides_next AS decline
FROM client_period
WHERE billed > 500 AND rides_year <= 10 AND rides_next BETWEEN 1 AND rides_year - 1
