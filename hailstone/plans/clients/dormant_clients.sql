SELECT client_id, concat_ws(' ', firstname, surname) AS name, coalesce(email, 'unknown') AS email,
       (SELECT max(datetime) FROM request r WHERE r.client_id = client.client_id) AS last_request
FROM client
WHERE client_id NOT IN (SELECT client_id FROM request WHERE datetime >= DATE '2015-01-01')
