WITH cells AS (
    SELECT column_name, cell, whole_number(cell) AS number, 1 AS present
    FROM weather_obs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(present) - count(cell) AS null_values,
       count(*) FILTER (cell = '') AS empty_values,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length,
       count(number) AS numeric_values,
       min(number) AS min_number,
       max(number) AS max_number
FROM (SELECT column_name FROM (DESCRIBE weather_obs)) LEFT JOIN cells USING (column_name)
GROUP BY ALL
