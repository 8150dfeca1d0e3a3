WITH days AS (
    SELECT entity, day, month, max(reading) AS high, min(reading) AS low
    FROM named WHERE day IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.*, 10 * count_if(b.high < a.high) >= 9 * count(*) AS warm,
           10 * count_if(b.low > a.low) >= 9 * count(*) AS cold
    FROM days a JOIN days b USING (entity, month) GROUP BY ALL
),
unusual AS (
    SELECT entity, 'warm' AS kind, day, high AS extreme FROM compared WHERE warm
    UNION ALL SELECT entity, 'cold', day, low FROM compared WHERE cold
)
SELECT entity, kind, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       if(kind = 'warm', max(extreme), min(extreme)) AS peak
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY entity, kind ORDER BY day))::INTEGER AS run
    FROM unusual
)
GROUP BY entity, kind, run HAVING count(*) >= 3
