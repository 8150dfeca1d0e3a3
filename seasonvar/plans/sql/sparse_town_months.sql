SELECT entity, month,
       (count(DISTINCT year) FILTER (reading IS NOT NULL))::INTEGER AS usable_years,
       max(year) FILTER (reading IS NOT NULL) AS only_year,
       count(*) AS observations
FROM pairs GROUP BY ALL HAVING usable_years < 2
