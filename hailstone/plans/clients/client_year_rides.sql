SELECT client_id, year, rides FROM client_year
