WITH RECURSIVE links AS (
    SELECT DISTINCT entity, town FROM named WHERE entity <> '' AND town IS NOT NULL
),
reach(town, other) AS (
    SELECT town, town FROM links
    UNION
    SELECT reach.town, b.town FROM reach JOIN links a ON a.town = other JOIN links b USING (entity)
)
SELECT reach.town AS code, min(other) AS group_code, count(DISTINCT other) AS group_codes,
       count(DISTINCT entity) AS group_names
FROM reach JOIN links ON links.town = other
GROUP BY ALL
