SELECT route, carrier_icao, sum(legs) AS legs, max(km) AS km, max(distance_band) AS distance_band,
       avg(100 * on_time_share) AS on_time_pct, avg(mean_arr_delay) AS mean_delay, avg(p50_arr_delay) AS p50,
       avg(p90_arr_delay) AS p90, avg(reliability_index) AS "index"
FROM route_month_kpi GROUP BY ALL HAVING sum(legs) >= 100
