SELECT code,
       CASE WHEN town IS NULL THEN 'unreadable_code'
            WHEN NOT EXISTS (FROM census c WHERE c.town = n.town) THEN 'not_in_census'
            WHEN NOT EXISTS (FROM census c WHERE c.town = n.town AND population IS NOT NULL)
                THEN 'no_population'
            ELSE 'below_threshold' END AS reason,
       observations, first_name
FROM (
    SELECT code, town, count(*) AS observations, min(entity) AS first_name FROM named GROUP BY ALL
) n
WHERE NOT EXISTS (FROM census c WHERE c.town = n.town AND population >= 1000)
