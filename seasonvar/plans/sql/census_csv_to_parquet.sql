SELECT * FROM census_export
