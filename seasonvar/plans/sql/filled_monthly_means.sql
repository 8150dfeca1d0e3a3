WITH regions AS (
    SELECT entity, region_name FROM pairs
    WHERE day IS NOT NULL AND reading IS NOT NULL AND region_name IS NOT NULL
    GROUP BY entity, region_name
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, region_name) = 1
),
normals AS (SELECT entity, month, median(avg_reading) AS normal FROM means GROUP BY ALL),
weather AS (
    SELECT region_name, year, month, median(avg_reading - normal) AS anomaly
    FROM means JOIN normals USING (entity, month) JOIN regions USING (entity) GROUP BY ALL
),
months AS (
    SELECT entity, (number // 12)::INTEGER AS year, (number % 12 + 1)::INTEGER AS month
    FROM (
        SELECT entity, unnest(range(min(year * 12 + month - 1), max(year * 12 + month))) AS number
        FROM means GROUP BY entity
    )
)
SELECT entity, year, month, coalesce(avg_reading, normal + anomaly) AS avg_reading,
       CASE WHEN means.avg_reading IS NOT NULL THEN 'observed'
            WHEN normal + anomaly IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source
FROM months
LEFT JOIN means USING (entity, year, month)
LEFT JOIN normals USING (entity, month)
LEFT JOIN regions USING (entity)
LEFT JOIN weather USING (region_name, year, month)
