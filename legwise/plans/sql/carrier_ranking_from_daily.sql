SELECT k.carrier_icao, c.carrier_name, sum(k.legs) AS records, sum(k.ghost_rows) AS ghost_rows,
       100.0 * sum(k.cancelled + k.ghost_rows) / NULLIF(sum(k.legs), 0) AS raw_cancel_pct,
       100.0 * sum(k.cancelled) / NULLIF(sum(k.legs - k.ghost_rows), 0) AS real_cancel_pct,
       100.0 * sum(k.punctual_departures) / NULLIF(sum(k.evaluable_departures), 0) AS punctuality_pct
FROM daily_kpi k JOIN carrier_dimension c ON c.carrier_icao = k.carrier_icao
GROUP BY ALL HAVING sum(k.legs) >= 2000
