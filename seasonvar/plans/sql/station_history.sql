WITH reports AS (
    SELECT station_id, day, town,
           nfc_normalize(lower(regexp_replace(entity, '^[[:space:]]+|[[:space:]]+$', '', 'g'))) AS name_key
    FROM named WHERE station_id IS NOT NULL AND day IS NOT NULL AND town IS NOT NULL
),
days AS (
    SELECT station_id, day, town, name_key FROM reports WHERE name_key <> ''
    GROUP BY station_id, day, town, name_key
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, town, name_key) = 1
),
changes AS (
    SELECT *, CASE WHEN lag(town) OVER w IS NULL THEN 'first'
                   WHEN town <> lag(town) OVER w AND name_key <> lag(name_key) OVER w THEN 'both'
                   WHEN town <> lag(town) OVER w THEN 'code'
                   WHEN name_key <> lag(name_key) OVER w THEN 'name' END AS change
    FROM days WINDOW w AS (PARTITION BY station_id ORDER BY day)
),
versions AS (
    SELECT station_id, version, town, name_key, min(day) AS valid_from, count(*)::INTEGER AS days,
           max(change) AS change
    FROM (SELECT *, (count(change) OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS version FROM changes)
    GROUP BY ALL
)
SELECT station_id, version, town AS code, name_key, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to, days, change
FROM versions
