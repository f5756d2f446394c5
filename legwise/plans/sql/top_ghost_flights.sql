SELECT CAST(row_number() OVER (ORDER BY g.occurrences DESC, g.carrier_icao, g.flight_number) AS INTEGER) AS rank,
       g.carrier_icao, c.carrier_name, g.flight_number, g.occurrences, g.cancelled, g.cancel_share, g.with_actual_departure
FROM ghost_flights g LEFT JOIN carrier_dimension c ON c.carrier_icao = g.carrier_icao
ORDER BY rank LIMIT 20
