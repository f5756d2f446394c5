SELECT CAST(row_number() OVER (ORDER BY p90 DESC, route, carrier_icao) AS INTEGER) AS rank, *
FROM (SELECT route, carrier_icao, sum(legs) AS legs, round(avg(mean_arr_delay), 1) AS mean_delay,
             round(avg(p90_arr_delay), 1) AS p90, round(avg(reliability_index), 1) AS "index"
      FROM route_month_kpi GROUP BY ALL)
WHERE legs >= 1000 AND mean_delay BETWEEN 5 AND 12 ORDER BY rank LIMIT 15
