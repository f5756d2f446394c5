SELECT count(*) AS legs_known_offset, count(*) FILTER (WHERE hour_brt <> local_hour_origin) AS legs_hour_changes,
       100.0 * count(*) FILTER (WHERE hour_brt <> local_hour_origin) / NULLIF(count(*), 0) AS share_pct
FROM flight_fact WHERE local_hour_origin IS NOT NULL
