WITH per AS (
  SELECT route, count(*) AS legs FROM flight_fact GROUP BY route
), med AS (
  SELECT route, CAST(min(sched_duration_min) FILTER (WHERE cd >= 0.5) AS INTEGER) AS m
  FROM (SELECT route, sched_duration_min, cume_dist() OVER (PARTITION BY route ORDER BY sched_duration_min) AS cd
        FROM flight_fact WHERE sched_duration_min IS NOT NULL)
  GROUP BY route
)
SELECT p.route, p.legs, m.m AS median_sched_duration, r.m AS reverse_median
FROM per p
LEFT JOIN med m ON m.route IS NOT DISTINCT FROM p.route
LEFT JOIN med r ON r.route = split_part(p.route, ' - ', 2) || ' - ' || split_part(p.route, ' - ', 1)
