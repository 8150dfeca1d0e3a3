SELECT *, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month
FROM (
    SELECT written_day(obs_date) AS obs_date, communes__name_ AS entity, communes__code_ AS code,
           whole_number(temperature) AS reading
    FROM weather_export WHERE communes__name_ IS NOT NULL
)
