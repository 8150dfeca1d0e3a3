SELECT day AS obs_date, as_exported(entity) AS entity, as_exported(code) AS code, reading, year,
       month
FROM named
