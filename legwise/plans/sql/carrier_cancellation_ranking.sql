SELECT f.carrier_icao, c.carrier_name, count(*) AS records, count(*) FILTER (WHERE f.ghost) AS ghost_rows,
       100.0 * count(*) FILTER (WHERE f.cancelled) / count(*) AS raw_cancel_pct,
       100.0 * count(*) FILTER (WHERE f.cancelled AND NOT f.ghost) / NULLIF(count(*) FILTER (WHERE NOT f.ghost), 0) AS real_cancel_pct,
       100.0 * count(*) FILTER (WHERE f.punctual_departure) / NULLIF(count(f.punctual_departure), 0) AS punctuality_pct
FROM flight_fact f JOIN carrier_dimension c ON c.carrier_icao = f.carrier_icao
GROUP BY ALL HAVING count(*) >= 1000
