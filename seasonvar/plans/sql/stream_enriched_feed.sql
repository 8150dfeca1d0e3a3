SELECT delivery_id, day AS obs_date, entity, code, reading, year, month, population
FROM deliveries JOIN census USING (town)
WHERE NOT withdrawn AND entity IS NOT NULL AND population >= 1000
