SELECT asked.name, requests, count(place.name) AS candidates,
       if(candidates = 1, min(place.name), NULL) AS suggestion
FROM (
    SELECT name, count(DISTINCT request_id) AS requests
    FROM (SELECT request_id, unnest([source, destination]) AS name FROM request)
    WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM place)
    GROUP BY name
) asked
LEFT JOIN place
  ON lower(trim(regexp_replace(asked.name, '\s+', ' ', 'g'), ' '))
   = lower(trim(regexp_replace(place.name, '\s+', ' ', 'g'), ' '))
GROUP BY asked.name, requests
