SELECT count(*) AS records, count(*) FILTER (WHERE in_cancellation) AS eligible, count(*) FILTER (WHERE ghost) AS ghost_rows,
       count(*) FILTER (WHERE agency_duplicate) AS agency_duplicates, count(*) FILTER (WHERE source_repeat) AS source_repeats,
       count(*) FILTER (WHERE implausible_speed) AS implausible,
       100.0 * count(*) FILTER (WHERE punctual_departure) / NULLIF(count(punctual_departure), 0) AS departure_punctuality_pct,
       100.0 * count(*) FILTER (WHERE punctual_arrival) / NULLIF(count(punctual_arrival), 0) AS arrival_punctuality_pct
FROM flight_fact
