SELECT entity,
       max(std_avg) FILTER (month = 1) AS std_01,
       max(std_avg) FILTER (month = 2) AS std_02,
       max(std_avg) FILTER (month = 3) AS std_03,
       max(std_avg) FILTER (month = 4) AS std_04,
       max(std_avg) FILTER (month = 5) AS std_05,
       max(std_avg) FILTER (month = 6) AS std_06,
       max(std_avg) FILTER (month = 7) AS std_07,
       max(std_avg) FILTER (month = 8) AS std_08,
       max(std_avg) FILTER (month = 9) AS std_09,
       max(std_avg) FILTER (month = 10) AS std_10,
       max(std_avg) FILTER (month = 11) AS std_11,
       max(std_avg) FILTER (month = 12) AS std_12,
       count(std_avg)::INTEGER AS known_months,
       first(month ORDER BY round(std_avg, 6) DESC, month) FILTER (std_avg IS NOT NULL)
           AS peak_month
FROM features WHERE entity IN (SELECT entity FROM means)
GROUP BY entity
