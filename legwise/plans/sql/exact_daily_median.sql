SELECT count(*) AS days, median(rate) AS median_interpolated, max(median_rate) AS median_lower,
       3.0 * median(rate) AS cut_interpolated,
       (SELECT count(*) FROM atypical_days WHERE rate > 3.0 * (SELECT median(rate) FROM atypical_days)) AS flagged_interpolated
FROM atypical_days
