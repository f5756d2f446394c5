SELECT * FROM atypical_days
