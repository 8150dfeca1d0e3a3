WITH headers AS (
    SELECT 'weather' AS source, * FROM weather_csv
    UNION ALL
    SELECT 'census', * FROM census_csv
),
fields AS (
    SELECT source, file_id, generate_subscripts(f, 1)::INTEGER AS position, unnest(f) AS raw_name
    FROM (
        SELECT *, split_fields(line_text) AS f FROM headers
        WHERE line_no = 1 AND NOT is_blank(line_text)
    )
),
cleaned AS (
    SELECT *, regexp_replace(raw_name, '[ ,;{}()\n\t=]', '_', 'g') AS clean_name FROM fields
)
SELECT *, count(clean_name) OVER (
    PARTITION BY source, file_id,
                 translate(clean_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) > 1 AS collides
FROM cleaned
