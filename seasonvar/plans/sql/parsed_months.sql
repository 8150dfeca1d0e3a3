SELECT obs_date AS text, month FROM typed
