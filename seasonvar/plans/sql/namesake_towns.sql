SELECT entity, town AS code, count(*) AS observations, avg(reading) AS avg_reading,
       count(*) OVER (PARTITION BY entity) AS name_codes
FROM of_large_towns GROUP BY entity, town
QUALIFY name_codes > 1
