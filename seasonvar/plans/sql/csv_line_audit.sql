WITH classified AS (
    SELECT l.file_id, l.line_no,
           CASE WHEN l.line_no = 1 THEN 'first'
                WHEN is_blank(l.line_text) THEN 'blank'
                WHEN l.line_text = h.line_text THEN 'header'
                WHEN len(split_fields(l.line_text)) < 13 THEN 'short'
                WHEN len(split_fields(l.line_text)) > 13 THEN 'long'
                ELSE 'good' END AS kind
    FROM weather_csv l LEFT JOIN weather_csv h ON h.file_id = l.file_id AND h.line_no = 1
)
SELECT file_id,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       min(line_no) FILTER (kind IN ('header', 'short', 'long')) AS first_bad_line
FROM classified GROUP BY ALL
