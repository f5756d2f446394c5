SELECT hour_brt, sum(legs) AS legs,
       sum(legs * punctuality_pct) / NULLIF(sum(legs) FILTER (WHERE punctuality_pct IS NOT NULL), 0) AS punctuality_pct,
       100 - sum(legs * punctuality_pct) / NULLIF(sum(legs) FILTER (WHERE punctuality_pct IS NOT NULL), 0) AS late_pct,
       sum(legs * mean_dep_delay) / NULLIF(sum(legs) FILTER (WHERE mean_dep_delay IS NOT NULL), 0) AS mean_dep_delay
FROM airport_hour_kpi GROUP BY hour_brt
