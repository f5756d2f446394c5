SELECT r.carrier_icao, r.carrier_name, r.records, g.ghost_pairs
FROM (SELECT f.carrier_icao, c.carrier_name, count(*) AS records
      FROM flight_fact f JOIN carrier_dimension c ON c.carrier_icao = f.carrier_icao
      GROUP BY ALL HAVING count(*) >= 1000) r
JOIN (SELECT carrier_icao, count(*) AS ghost_pairs FROM ghost_flights GROUP BY 1) g ON g.carrier_icao = r.carrier_icao
