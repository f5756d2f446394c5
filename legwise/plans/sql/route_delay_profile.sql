SELECT route, count(*) AS evaluated, avg(arr_delay_min) AS mean_arr_delay,
       CAST(min(arr_delay_min) FILTER (WHERE cd >= 0.9) AS INTEGER) AS p90_arr_delay
FROM (SELECT route, arr_delay_min, cume_dist() OVER (PARTITION BY route ORDER BY arr_delay_min) AS cd
      FROM flight_fact WHERE in_punctuality AND arr_delay_min IS NOT NULL)
GROUP BY route
