SELECT * FROM typed_legs
