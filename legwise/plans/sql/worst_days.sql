SELECT CAST(row_number() OVER (ORDER BY rate DESC, day) AS INTEGER) AS rank, day, legs, cancelled, rate, median_rate,
       times_median, atypical
FROM atypical_days ORDER BY rank LIMIT 10
