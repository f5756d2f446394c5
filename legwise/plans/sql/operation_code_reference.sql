SELECT domain, code, description, catalogued FROM operation_codes
