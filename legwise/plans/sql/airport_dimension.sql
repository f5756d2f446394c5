SELECT * FROM airport_dimension
