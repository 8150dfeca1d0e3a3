WITH town_years AS (
    SELECT town, year, coalesce(
        (SELECT first(population ORDER BY census_year DESC, revision_id DESC)
         FROM revisions r WHERE r.town = t.town AND census_year <= t.year),
        (SELECT max(population) FROM census c WHERE c.town = t.town)
    ) AS population
    FROM (SELECT DISTINCT town, year FROM named) t
),
per_year AS (
    SELECT entity, year, month,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM named JOIN town_years USING (town, year) WHERE population >= 1000 GROUP BY ALL
)
SELECT entity, month, stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
       stddev_samp(max_reading) AS std_max
FROM per_year GROUP BY ALL
