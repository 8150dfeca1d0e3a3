SELECT obs_date AS text, day AS obs_date FROM typed
