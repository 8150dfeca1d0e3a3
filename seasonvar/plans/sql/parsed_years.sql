SELECT obs_date AS text, year FROM typed
