SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, carrier_icao, flight_number) AS INTEGER) AS rank, *
FROM (SELECT f.carrier_icao, c.carrier_name, f.flight_number, count(*) AS occurrences,
             count(*) FILTER (WHERE f.cancelled) AS cancelled, count(f.actual_departure) AS departed
      FROM flight_fact f LEFT JOIN carrier_dimension c ON c.carrier_icao = f.carrier_icao
      WHERE f.ghost GROUP BY ALL)
ORDER BY rank LIMIT 8
