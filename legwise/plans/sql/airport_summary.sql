SELECT d.airport_icao, d.airport_name, d.served_city, d.state, d.latitude, d.longitude, d.utc_offset,
       d.operates_at_night, d.country_class, count(*) AS legs,
       100.0 * count(*) FILTER (WHERE f.punctual_departure) / NULLIF(count(f.punctual_departure), 0) AS punctuality_pct
FROM flight_fact f JOIN airport_dimension d ON f.origin_icao = d.airport_icao
GROUP BY ALL HAVING count(*) >= 100
