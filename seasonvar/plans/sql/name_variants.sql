SELECT entity,
       first(entity) OVER (PARTITION BY name ORDER BY observations DESC, entity) AS usual_name,
       observations
FROM (
    SELECT entity, count(*) AS observations,
           regexp_replace(entity, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
           lower(nfc_normalize(trimmed)) AS name
    FROM named GROUP BY entity
)
QUALIFY entity <> usual_name
