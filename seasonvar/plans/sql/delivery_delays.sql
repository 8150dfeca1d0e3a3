SELECT date_trunc('month', received_at)::DATE AS received,
       CASE WHEN days IS NULL THEN 'undated'
            WHEN days <= 1 THEN 'within_a_day'
            WHEN days <= 7 THEN 'within_a_week'
            WHEN days <= 31 THEN 'within_a_month'
            WHEN days <= 366 THEN 'within_a_year'
            ELSE 'later' END AS delay,
       count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT delivery_id) FILTER (withdrawn) AS withdrawals,
       count(*) - count(DISTINCT delivery_id) AS redeliveries
FROM (SELECT *, received_at::DATE - written_day(obs_date) AS days FROM weather_feed)
GROUP BY ALL
