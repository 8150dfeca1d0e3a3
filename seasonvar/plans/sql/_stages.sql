-- The stages that the statements share.
WITH typed AS (
    SELECT *, year(day)::INTEGER AS year, month(day)::INTEGER AS month
    FROM (
        SELECT *, communes__name_ AS entity, communes__code_ AS code, written_day(obs_date) AS day,
               whole_number(communes__code_) AS town, whole_number(temperature) AS reading
        FROM weather_obs
    )
),
named AS (SELECT * FROM typed WHERE entity IS NOT NULL),
census AS (
    SELECT whole_number(codgeo) AS town, whole_number(population) AS population FROM census_towns
),
pairs AS (SELECT * FROM named JOIN census USING (town) WHERE population >= 1000),
of_large_towns AS (
    SELECT * FROM named WHERE town IN (SELECT town FROM census WHERE population >= 1000)
),
monthly AS (
    SELECT entity, year, month, count(reading) AS readings,
           avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
    FROM pairs GROUP BY ALL
),
means AS (SELECT * FROM monthly WHERE month IS NOT NULL AND readings > 0),
features AS (
    SELECT entity, month, stddev_samp(avg_reading) AS std_avg, stddev_samp(min_reading) AS std_min,
           stddev_samp(max_reading) AS std_max
    FROM monthly GROUP BY ALL
),
points AS (SELECT * FROM features WHERE std_avg IS NOT NULL),
weather_export AS (
    SELECT f[1] AS station_id, f[2] AS obs_date, f[3] AS communes__name_, f[4] AS communes__code_,
           f[5] AS temperature, f[6] AS humidity, f[7] AS pressure, f[8] AS wind_speed,
           f[9] AS latitude, f[10] AS longitude, f[11] AS altitude, f[12] AS region_name,
           f[13] AS remark
    FROM (
        SELECT split_fields(line_text) AS f FROM weather_csv
        WHERE line_no <> 1 AND NOT is_blank(line_text)
    )
),
census_export AS (
    SELECT f[1] AS codgeo, f[2] AS libgeo, f[3] AS dep, f[4] AS population, f[5] AS households,
           f[6] AS area_km2, f[7] AS remark
    FROM (
        SELECT split_fields(line_text) AS f FROM census_csv
        WHERE line_no <> 1 AND NOT is_blank(line_text)
    )
),
deliveries AS (
    SELECT *, year(day)::INTEGER AS year, month(day)::INTEGER AS month
    FROM (
        SELECT DISTINCT *, communes__name_ AS entity, communes__code_ AS code,
               written_day(obs_date) AS day, whole_number(communes__code_) AS town,
               whole_number(temperature) AS reading
        FROM weather_feed
    )
),
winners AS (
    SELECT * FROM deliveries WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date ORDER BY received_at DESC, delivery_id DESC) = 1
),
corrected AS (
    SELECT * FROM typed ANTI JOIN winners USING (station_id, obs_date)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT withdrawn
),
revisions AS (
    SELECT * FROM (
        SELECT whole_number(codgeo) AS town, whole_number(population) AS population, census_year,
               revision_id
        FROM census_revisions
    )
    WHERE town IS NOT NULL AND population IS NOT NULL
)
