SELECT day AS obs_date, entity, code, reading, year, month FROM named
