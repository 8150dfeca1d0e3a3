WITH codes AS (
    SELECT town, count(*) AS census_rows, count(*) FILTER (population >= 1000) AS passing_rows,
           min(population) AS min_population, max(population) AS max_population
    FROM census WHERE town IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
counted AS (
    SELECT *, (SELECT count(*) FROM named WHERE named.town = codes.town) AS observations FROM codes
)
SELECT town AS code, * EXCLUDE (town), observations * greatest(passing_rows - 1, 0) AS extra_rows
FROM counted
