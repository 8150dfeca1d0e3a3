SELECT 'read' AS stage, count(*) AS row_count FROM weather_obs
UNION ALL SELECT 'named', count(*) FROM named
UNION ALL SELECT 'joined', count(*) FROM named LEFT JOIN census USING (town)
UNION ALL SELECT 'large_town', count(*) FROM pairs
UNION ALL SELECT 'monthly', count(*) FROM monthly
UNION ALL SELECT 'town_months', count(*) FROM features
UNION ALL SELECT 'clustered', count(*) FROM points
