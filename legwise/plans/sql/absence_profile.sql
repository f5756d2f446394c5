SELECT r.*, t.*
FROM (SELECT count(*) AS rows,
             count(*) FILTER (WHERE actual_departure_text IS NULL OR actual_departure_text = '' OR lower(actual_departure_text) = 'null') AS actual_departure_absent,
             count(*) FILTER (WHERE lower(actual_departure_text) = 'null') AS absent_as_text,
             count(*) FILTER (WHERE contains(sched_departure_text, '.')) AS with_fraction,
             count(*) FILTER (WHERE fraction_marker) AS marker_true
      FROM raw_legs) r,
     (SELECT count(sched_departure) AS sched_departure_ok, count(actual_departure) AS actual_departure_ok,
             count(sched_arrival) AS sched_arrival_ok, count(actual_arrival) AS actual_arrival_ok,
             count(dep_delay_min) AS dep_delay_ok, count(sched_duration_min) AS sched_duration_ok
      FROM typed_legs) t
