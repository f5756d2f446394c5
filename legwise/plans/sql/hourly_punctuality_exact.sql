SELECT hour_brt, count(*) AS legs, count(punctual_departure) AS evaluable, count(*) FILTER (WHERE punctual_departure) AS punctual,
       100.0 * count(*) FILTER (WHERE punctual_departure) / NULLIF(count(punctual_departure), 0) AS punctuality_pct,
       100 - 100.0 * count(*) FILTER (WHERE punctual_departure) / NULLIF(count(punctual_departure), 0) AS late_pct,
       avg(dep_delay_min) AS mean_dep_delay
FROM ah_pop GROUP BY hour_brt
