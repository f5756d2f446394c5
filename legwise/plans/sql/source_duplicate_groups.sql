SELECT leg_hash, carrier_icao, flight_number, di_code, line_type, origin_icao, dest_icao, sched_departure, flight_status,
       count(*) AS occurrences, list_sort(list_distinct(list(source_file))) AS files,
       CAST(len(list_distinct(list(source_file))) AS INTEGER) AS file_count
FROM typed_legs
GROUP BY leg_hash, carrier_icao, flight_number, di_code, line_type, origin_icao, dest_icao, sched_departure, flight_status
HAVING count(*) > 1
