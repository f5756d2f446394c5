SELECT source_file, line_no, carrier_icao, flight_number, di_code, line_type, origin_icao, dest_icao,
       sched_departure_text, actual_departure_text, sched_arrival_text, actual_arrival_text, flight_status,
       justification_code, fraction_marker, published_on
FROM raw_legs
