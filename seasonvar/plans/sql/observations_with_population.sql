SELECT day AS obs_date, entity, code, reading, year, month, population
FROM named LEFT JOIN census USING (town)
