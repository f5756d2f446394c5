SELECT * FROM aerodromes
