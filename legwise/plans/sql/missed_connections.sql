SELECT i.dest_icao AS airport_icao, i.carrier_icao, count(*) AS connections,
       count(*) FILTER (WHERE o.actual_departure < i.actual_arrival + INTERVAL 45 MINUTE) AS missed,
       100.0 * count(*) FILTER (WHERE o.actual_departure < i.actual_arrival + INTERVAL 45 MINUTE) / count(*) AS missed_pct
FROM flight_fact i JOIN flight_fact o
  ON i.carrier_icao = o.carrier_icao AND i.dest_icao = o.origin_icao AND o.dest_icao <> i.origin_icao
 AND o.sched_departure BETWEEN i.sched_arrival + INTERVAL 45 MINUTE AND i.sched_arrival + INTERVAL 240 MINUTE
WHERE i.in_punctuality AND o.in_punctuality AND i.actual_arrival IS NOT NULL AND o.actual_departure IS NOT NULL
GROUP BY 1, 2
