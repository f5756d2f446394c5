WITH h AS (
  SELECT hour_brt, 100 - sum(legs * punctuality_pct) / NULLIF(sum(legs) FILTER (WHERE punctuality_pct IS NOT NULL), 0) AS late
  FROM airport_hour_kpi GROUP BY hour_brt
), hh AS (SELECT * FROM h WHERE late IS NOT NULL)
SELECT (SELECT hour_brt FROM hh ORDER BY late DESC, hour_brt LIMIT 1) AS worst_hour,
       (SELECT late FROM hh ORDER BY late DESC, hour_brt LIMIT 1) AS worst_late_pct,
       (SELECT hour_brt FROM hh ORDER BY late, hour_brt LIMIT 1) AS best_hour,
       (SELECT late FROM hh ORDER BY late, hour_brt LIMIT 1) AS best_late_pct,
       (SELECT day FROM atypical_days ORDER BY rate DESC, day LIMIT 1) AS peak_day,
       (SELECT rate FROM atypical_days ORDER BY rate DESC, day LIMIT 1) AS peak_rate
