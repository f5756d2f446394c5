SELECT k.carrier_icao, c.carrier_name, CAST(date_trunc('month', k.day) AS DATE) AS month_start, sum(k.legs) AS legs,
       sum(k.cancelled) AS cancelled,
       100.0 * sum(k.cancelled) / NULLIF(sum(k.legs), 0) AS cancel_pct,
       100.0 * sum(k.punctual_departures) / NULLIF(sum(k.evaluable_departures), 0) AS departure_punctuality_pct,
       100.0 * sum(k.punctual_arrivals) / NULLIF(sum(k.evaluable_arrivals), 0) AS arrival_punctuality_pct,
       100.0 * sum(k.punctual_departures) FILTER (WHERE NOT k.atypical_day)
             / NULLIF(sum(k.evaluable_departures) FILTER (WHERE NOT k.atypical_day), 0) AS departure_punctuality_normal_days_pct
FROM daily_kpi k LEFT JOIN carrier_dimension c ON c.carrier_icao = k.carrier_icao
GROUP BY k.carrier_icao, c.carrier_name, CAST(date_trunc('month', k.day) AS DATE)
