SELECT * FROM flight_fact
