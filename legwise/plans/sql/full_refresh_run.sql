SELECT 'raw_legs' AS table_name, CAST((SELECT count(*) FROM raw_legs) AS BIGINT) AS rows
UNION ALL
SELECT 'typed_legs' AS table_name, CAST((SELECT count(*) FROM typed_legs) AS BIGINT) AS rows
UNION ALL
SELECT 'duplicate_groups' AS table_name, CAST((SELECT count(*) FROM (SELECT 1 FROM typed_legs
      GROUP BY leg_hash, carrier_icao, flight_number, di_code, line_type, origin_icao, dest_icao, sched_departure, flight_status
      HAVING count(*) > 1)) AS BIGINT) AS rows
UNION ALL
SELECT 'aerodromes' AS table_name, CAST((SELECT count(*) FROM aerodromes) AS BIGINT) AS rows
UNION ALL
SELECT 'carriers' AS table_name, CAST((SELECT count(*) FROM carriers) AS BIGINT) AS rows
UNION ALL
SELECT 'malformed_registry_lines' AS table_name, CAST((SELECT count(*) FROM registry_lines
      WHERE source_file IN ('carriers_national.csv', 'carriers_foreign.csv') AND starts_with(decode(line_bytes), '"')
        AND len(string_split(decode(line_bytes), '";"')) <> 13) AS BIGINT) AS rows
UNION ALL
SELECT 'operation_codes_ref' AS table_name, CAST((SELECT count(*) FROM operation_codes) AS BIGINT) AS rows
UNION ALL
SELECT 'airport_dimension' AS table_name, CAST((SELECT count(*) FROM airport_dimension) AS BIGINT) AS rows
UNION ALL
SELECT 'carrier_dimension' AS table_name, CAST((SELECT count(*) FROM carrier_dimension) AS BIGINT) AS rows
UNION ALL
SELECT 'ghost_flights' AS table_name, CAST((SELECT count(*) FROM ghost_flights) AS BIGINT) AS rows
UNION ALL
SELECT 'atypical_days' AS table_name, CAST((SELECT count(*) FROM atypical_days) AS BIGINT) AS rows
UNION ALL
SELECT 'flight_fact' AS table_name, CAST((SELECT count(*) FROM flight_fact) AS BIGINT) AS rows
UNION ALL
SELECT 'route_month_kpi' AS table_name, CAST((SELECT count(*) FROM route_month_kpi) AS BIGINT) AS rows
UNION ALL
SELECT 'daily_kpi' AS table_name, CAST((SELECT count(*) FROM daily_kpi) AS BIGINT) AS rows
UNION ALL
SELECT 'airport_hour_kpi' AS table_name, CAST((SELECT count(*) FROM airport_hour_kpi) AS BIGINT) AS rows
