SELECT station_id, obs_date, count(*) AS copies, count(DISTINCT report) AS versions,
       min(degrees) AS min_temperature, max(degrees) AS max_temperature,
       min(degrees) IS DISTINCT FROM max(degrees) AS conflict
FROM (
    SELECT station_id, obs_date, o AS report, decimal_number(temperature) AS degrees
    FROM weather_obs o WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1
