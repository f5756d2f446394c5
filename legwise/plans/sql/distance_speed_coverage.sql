SELECT count(*) AS legs, count(km) AS with_km, CAST(count(km) AS DOUBLE) / NULLIF(count(*), 0) AS km_coverage,
       count(implausible_speed) AS speed_computable, count(*) FILTER (WHERE implausible_speed) AS implausible,
       CAST(count(*) FILTER (WHERE implausible_speed) AS DOUBLE) / NULLIF(count(implausible_speed), 0) AS implausible_share,
       (SELECT min(planned_speed_kmh) FILTER (WHERE cd >= 0.5)
          FROM (SELECT planned_speed_kmh, cume_dist() OVER (ORDER BY planned_speed_kmh) AS cd
                FROM flight_fact WHERE planned_speed_kmh IS NOT NULL)) AS median_speed,
       (SELECT min(planned_speed_kmh) FILTER (WHERE cd >= 0.95)
          FROM (SELECT planned_speed_kmh, cume_dist() OVER (ORDER BY planned_speed_kmh) AS cd
                FROM flight_fact WHERE planned_speed_kmh IS NOT NULL)) AS p95_speed
FROM flight_fact
