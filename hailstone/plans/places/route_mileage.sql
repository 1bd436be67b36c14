SELECT source, destination, miles, count(*) AS rides, sum(miles) AS total_miles,
       avg(amount) AS avg_fare
FROM completed JOIN distance USING (source, destination)
GROUP BY ALL
