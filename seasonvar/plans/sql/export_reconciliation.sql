WITH sides AS (
    SELECT 'archive' AS side, * FROM weather_obs
    UNION ALL BY NAME
    SELECT 'export' AS side, * FROM weather_export
),
contents AS (
    SELECT nullif(station_id, '') AS station, nullif(obs_date, '') AS moment,
           nullif(communes__name_, '') AS name, whole_number(communes__code_) AS town,
           whole_number(temperature) AS reading,
           count(*) FILTER (side = 'archive') AS archived, count(*) FILTER (side = 'export') AS exported
    FROM sides GROUP BY ALL
),
reports AS (
    SELECT station AS station_id, moment AS obs_date, sum(archived)::BIGINT AS archive_rows,
           sum(exported)::BIGINT AS export_rows, sum(least(archived, exported))::BIGINT AS matched_rows
    FROM contents GROUP BY ALL
)
SELECT *, CASE WHEN archive_rows = 0 THEN 'added' WHEN export_rows = 0 THEN 'lost'
               WHEN archive_rows = export_rows AND export_rows = matched_rows THEN 'same'
               ELSE 'changed' END AS status
FROM reports
