SELECT day AS obs_date, entity, code, reading, year, month, population
FROM typed LEFT JOIN census USING (town)
