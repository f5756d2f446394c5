SELECT * FROM carrier_dimension
