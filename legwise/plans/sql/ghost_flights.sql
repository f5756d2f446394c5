SELECT * FROM ghost_flights
