SELECT station_id, count(*) AS readings, count(*) FILTER (is_celsius) AS in_celsius,
       count(*) FILTER (NOT is_celsius AND degrees NOT BETWEEN 183 AND 334) AS impossible
FROM (
    SELECT station_id, decimal_number(temperature) AS degrees,
           degrees BETWEEN -90 AND 60 AND degrees <> 0 AS is_celsius
    FROM typed WHERE reading IS NOT NULL
)
GROUP BY ALL HAVING in_celsius + impossible > 0
