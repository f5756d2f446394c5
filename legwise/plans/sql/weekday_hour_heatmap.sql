WITH cells AS (
  SELECT weekday_no, weekday_name, hour_brt, sum(legs) AS legs,
         sum(legs * punctuality_pct) / NULLIF(sum(legs) FILTER (WHERE punctuality_pct IS NOT NULL), 0) AS punctuality_pct
  FROM airport_hour_kpi GROUP BY ALL
), c2 AS (SELECT *, 100 - punctuality_pct AS late_pct FROM cells)
SELECT c2.*, CASE WHEN late_pct IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (late_pct - b.lo) / (b.hi - b.lo) END AS scaled
FROM c2, (SELECT min(late_pct) AS lo, max(late_pct) AS hi FROM c2) b
