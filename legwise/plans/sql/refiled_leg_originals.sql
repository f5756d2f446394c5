SELECT d.leg_id, any_value(d.carrier_icao) AS carrier_icao, any_value(d.source_file) AS source_file,
       count(o.leg_id) AS originals, min(o.leg_id) AS original_leg_id,
       CASE WHEN count(o.leg_id) > 0 THEN count(*) FILTER (WHERE o.source_file = d.source_file) = 0 END AS other_file
FROM typed_legs d LEFT JOIN typed_legs o
  ON o.di_code <> 'D' AND o.carrier_icao = d.carrier_icao AND o.flight_number = d.flight_number
 AND o.origin_icao = d.origin_icao AND o.dest_icao = d.dest_icao
 AND coalesce(o.actual_departure, o.sched_departure) = coalesce(d.actual_departure, d.sched_departure)
WHERE d.di_code = 'D'
GROUP BY d.leg_id
