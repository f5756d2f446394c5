WITH expected_names AS (
  SELECT unnest(['Carrier ICAO', 'Flight Number', 'Authorization Code (DI)', 'Line Type Code', 'Origin Aerodrome ICAO',
                 'Destination Aerodrome ICAO', 'Scheduled Departure', 'Actual Departure', 'Scheduled Arrival',
                 'Actual Arrival', 'Flight Status', 'Justification Code']) AS name
), header_names AS (
  SELECT source_file, list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS names
  FROM leg_file_lines WHERE line_no = 2
), files AS (
  SELECT DISTINCT source_file FROM leg_file_lines
), missing AS (
  SELECT count(*) AS n FROM files f CROSS JOIN expected_names e LEFT JOIN header_names h USING (source_file)
  WHERE h.names IS NULL OR NOT list_contains(h.names, e.name)
), census AS (
  SELECT coalesce(r.parsed_rows, 0) - coalesce(p.physical_lines, 0) AS difference
  FROM (SELECT source_file, count(*) - 2 AS physical_lines FROM leg_file_lines GROUP BY 1) p
  FULL OUTER JOIN (SELECT source_file, count(*) AS parsed_rows FROM raw_legs GROUP BY 1) r ON p.source_file = r.source_file
), wide_rows AS (
  SELECT count(*) AS n
  FROM flight_fact f
  LEFT JOIN carrier_dimension c ON c.carrier_icao = f.carrier_icao
  LEFT JOIN airport_dimension o ON o.airport_icao = f.origin_icao
  LEFT JOIN airport_dimension d ON d.airport_icao = f.dest_icao
  LEFT JOIN operation_codes cd ON cd.domain = 'codigo_di' AND cd.code = f.di_code
  LEFT JOIN operation_codes cl ON cl.domain = 'codigo_tipo_linha' AND cl.code = f.line_type
), v(contract, value, fatal, ord) AS (
  SELECT 'required_columns', (SELECT n FROM missing), true, 1
  UNION ALL SELECT 'file_reconciliation', (SELECT count(*) FROM census WHERE difference <> 0), true, 2
  UNION ALL SELECT 'typed_count', (SELECT count(*) FROM raw_legs) - (SELECT count(*) FROM typed_legs), true, 3
  UNION ALL SELECT 'leg_id_unique', (SELECT count(*) FROM (SELECT leg_id FROM typed_legs GROUP BY 1 HAVING count(*) > 1)), true, 4
  UNION ALL SELECT 'leg_hash_unique', (SELECT count(*) FROM (SELECT leg_hash FROM typed_legs GROUP BY 1 HAVING count(*) > 1)), false, 5
  UNION ALL SELECT 'status_domain', (SELECT count(*) FROM typed_legs WHERE flight_status NOT IN ('REALIZADO', 'CANCELADO')), true, 6
  UNION ALL SELECT 'duration_not_negative', (SELECT count(*) FROM typed_legs WHERE sched_duration_min < 0), true, 7
  UNION ALL SELECT 'codes_in_reference', (SELECT count(*) FROM (
      SELECT DISTINCT u.domain, u.code
      FROM (SELECT 'codigo_di' AS domain, di_code AS code FROM typed_legs WHERE di_code IS NOT NULL
            UNION ALL SELECT 'codigo_tipo_linha', line_type FROM typed_legs WHERE line_type IS NOT NULL) u
      WHERE NOT EXISTS (SELECT 1 FROM operation_codes o WHERE o.domain = u.domain AND o.code = u.code))), false, 8
  UNION ALL SELECT 'carrier_union_count', (SELECT count(*) FROM carriers)
      - (SELECT count(*) FROM registry_lines WHERE source_file IN ('carriers_national.csv', 'carriers_foreign.csv') AND line_no >= 3), true, 9
  UNION ALL SELECT 'registry_key_unique',
      (SELECT count(*) FROM (SELECT icao FROM carriers WHERE icao <> '' GROUP BY 1 HAVING count(*) > 1))
      + (SELECT count(*) FROM (SELECT icao FROM aerodromes WHERE icao <> '' GROUP BY 1 HAVING count(*) > 1)), true, 10
  UNION ALL SELECT 'registered_airport_offset', (SELECT count(*) FROM airport_dimension WHERE in_registry AND utc_offset IS NULL), true, 11
  UNION ALL SELECT 'wide_count', (SELECT n FROM wide_rows) - (SELECT count(*) FROM flight_fact), true, 12
  UNION ALL SELECT 'fact_count', (SELECT count(*) FROM flight_fact) - (SELECT count(*) FROM typed_legs), true, 13
)
SELECT contract, CAST(value AS BIGINT) AS value, CAST(0 AS BIGINT) AS expected, fatal,
       CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM v
