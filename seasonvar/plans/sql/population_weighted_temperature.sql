WITH towns AS (SELECT town, max(population) AS inhabitants FROM census GROUP BY ALL),
town_means AS (
    SELECT town, inhabitants, year, month, avg(reading) AS mean
    FROM named JOIN towns USING (town)
    WHERE inhabitants >= 1000 AND day IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, count(*) AS towns, sum(inhabitants)::BIGINT AS population,
       avg(mean) AS plain_mean, sum(mean * inhabitants) / sum(inhabitants) AS weighted_mean
FROM town_means GROUP BY ALL
