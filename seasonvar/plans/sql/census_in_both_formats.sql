SELECT 'parquet' AS file_format, * FROM census_towns
UNION ALL
SELECT 'csv', * FROM census_export
