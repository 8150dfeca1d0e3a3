SELECT * REPLACE (as_exported(entity) AS entity) FROM features
