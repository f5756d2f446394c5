-- Reference layers of the leg pipeline in DuckDB SQL, written from the job
-- descriptions. Every reference query is this chain plus one final SELECT.
leg_published AS (
  SELECT source_file,
         TRY_CAST(NULLIF(regexp_extract(line, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS published_on
  FROM leg_file_lines WHERE line_no = 1
),
leg_fields AS (
  SELECT source_file, line_no,
         CASE WHEN line LIKE '"%"' THEN string_split(substr(line, 2, length(line) - 2), '";"')
              ELSE string_split(line, ';') END AS f
  FROM leg_file_lines WHERE line_no >= 3
),
raw_legs AS (
  SELECT x.source_file, x.line_no,
         NULLIF(f[1], '') AS carrier_icao, NULLIF(f[2], '') AS flight_number, NULLIF(f[3], '') AS di_code,
         NULLIF(f[4], '') AS line_type, NULLIF(f[5], '') AS origin_icao, NULLIF(f[6], '') AS dest_icao,
         NULLIF(f[7], '') AS sched_departure_text, NULLIF(f[8], '') AS actual_departure_text,
         NULLIF(f[9], '') AS sched_arrival_text, NULLIF(f[10], '') AS actual_arrival_text,
         NULLIF(f[11], '') AS flight_status, NULLIF(f[12], '') AS justification_code,
         contains(NULLIF(f[7], ''), '.') AS fraction_marker, p.published_on
  FROM leg_fields x LEFT JOIN leg_published p USING (source_file)
),
legs_parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(sched_departure_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(sched_departure_text AS TIMESTAMP) END AS sched_departure,
    CASE WHEN regexp_full_match(actual_departure_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(actual_departure_text AS TIMESTAMP) END AS actual_departure,
    CASE WHEN regexp_full_match(sched_arrival_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(sched_arrival_text AS TIMESTAMP) END AS sched_arrival,
    CASE WHEN regexp_full_match(actual_arrival_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(actual_arrival_text AS TIMESTAMP) END AS actual_arrival
  FROM raw_legs r
),
legs_hashed AS (
  SELECT *,
    sha256(concat_ws('|', carrier_icao, flight_number, di_code, origin_icao, dest_icao,
           coalesce(strftime(sched_departure, '%Y-%m-%d %H:%M:%S'), 'SEM_PREVISTO'),
           coalesce(strftime(actual_departure, '%Y-%m-%d %H:%M:%S'), 'SEM_REAL'))) AS leg_hash,
    CAST(date_sub('minute', sched_departure, actual_departure) AS INTEGER) AS dep_delay_min,
    CAST(date_sub('minute', sched_arrival, actual_arrival) AS INTEGER) AS arr_delay_min,
    CAST(date_sub('minute', sched_departure, sched_arrival) AS INTEGER) AS sched_duration_min,
    CAST(date_sub('minute', actual_departure, actual_arrival) AS INTEGER) AS actual_duration_min
  FROM legs_parsed
),
typed_legs AS (
  SELECT leg_hash || '#' || CAST(occurrence AS VARCHAR) AS leg_id, leg_hash, occurrence,
         carrier_icao, flight_number, di_code, line_type, origin_icao, dest_icao,
         sched_departure, actual_departure, sched_arrival, actual_arrival,
         CAST(sched_departure AS DATE) AS sched_date, flight_status,
         CASE WHEN justification_code = 'N/A' THEN NULL ELSE justification_code END AS justification_code,
         dep_delay_min, arr_delay_min, dep_delay_min - arr_delay_min AS recovered_min,
         sched_duration_min, actual_duration_min, fraction_marker, source_file, line_no, published_on
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY leg_hash ORDER BY source_file, line_no) AS INTEGER) AS occurrence
        FROM legs_hashed)
),
aero_text AS (
  SELECT source_file, line_no,
         array_to_string(list_transform(range(0, octet_length(line_bytes)),
             lambda i: chr(CAST(('0x' || substr(hex(line_bytes), 2 * i + 1, 2)) AS INTEGER))), '') AS line
  FROM registry_lines WHERE source_file = 'aerodromes_public.csv'
),
aero_fields AS (
  SELECT source_file, line_no, string_split(line, ';') AS f FROM aero_text WHERE line_no >= 3
),
aerodromes AS (
  SELECT NULLIF(f[1], '') AS icao, NULLIF(f[2], '') AS ciad, NULLIF(f[3], '') AS name, NULLIF(f[4], '') AS city,
         NULLIF(f[5], '') AS state, NULLIF(f[6], '') AS served_city, NULLIF(f[7], '') AS served_state,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f[8] AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f[9] AS DOUBLE) END AS longitude,
         NULLIF(f[10], '') AS latitude_dms, NULLIF(f[11], '') AS longitude_dms,
         CASE WHEN regexp_full_match(replace(f[12], ',', '.'), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(replace(f[12], ',', '.') AS DOUBLE) END AS altitude_m,
         NULLIF(f[14], '') AS night_operation, a.source_file,
         (SELECT TRY_CAST(NULLIF(regexp_extract(t.line, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)
            FROM aero_text t WHERE t.line_no = 1) AS published_on
  FROM aero_fields a
),
carrier_fields AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(regexp_replace(decode(line_bytes), '^"', ''), '"$', ''), '";"') AS f
  FROM registry_lines
  WHERE source_file IN ('carriers_national.csv', 'carriers_foreign.csv') AND line_no >= 3
),
carriers AS (
  SELECT source_file, line_no, NULLIF(f[1], '') AS icao, NULLIF(f[2], '') AS iata, NULLIF(f[3], '') AS legal_name,
         NULLIF(f[5], '') AS service, NULLIF(f[8], '') AS city, NULLIF(f[9], '') AS state, NULLIF(f[13], '') AS active,
         CASE source_file WHEN 'carriers_national.csv' THEN 'national' ELSE 'foreign' END AS registry_origin
  FROM carrier_fields
),
airport_codes AS (
  SELECT origin_icao AS airport_icao FROM typed_legs WHERE origin_icao IS NOT NULL
  UNION
  SELECT dest_icao FROM typed_legs WHERE dest_icao IS NOT NULL
),
airport_dimension AS (
  SELECT c.airport_icao,
         coalesce(a.name, 'AIRPORT NOT IN REGISTRY (' || c.airport_icao || ')') AS airport_name,
         a.city, coalesce(a.served_city, a.city) AS served_city, coalesce(a.state, a.served_state) AS state,
         a.latitude, a.longitude, a.altitude_m, a.night_operation,
         CASE WHEN a.night_operation IS NULL THEN NULL WHEN a.night_operation = 'Sem Operação' THEN false ELSE true END AS operates_at_night,
         CASE WHEN regexp_matches(c.airport_icao, '^S[BDIJNSW]') THEN 'domestic' ELSE 'foreign' END AS country_class,
         CAST(CASE WHEN c.airport_icao = 'SBFN' THEN -2
                   WHEN c.airport_icao IN ('SBTT', 'SWEI') THEN -5
                   WHEN coalesce(a.state, a.served_state) = 'Acre' THEN -5
                   WHEN coalesce(a.state, a.served_state) IN ('Amazonas', 'Rondônia', 'Roraima', 'Mato Grosso', 'Mato Grosso do Sul') THEN -4
                   WHEN coalesce(a.state, a.served_state) IS NOT NULL THEN -3 END AS INTEGER) AS utc_offset,
         a.icao IS NOT NULL AS in_registry
  FROM airport_codes c LEFT JOIN aerodromes a ON a.icao = c.airport_icao
),
carrier_dimension AS (
  SELECT c.carrier_icao,
         coalesce(r.legal_name, 'CARRIER NOT IN REGISTRY (' || c.carrier_icao || ')') AS carrier_name,
         r.iata, r.service, r.registry_origin, r.icao IS NOT NULL AS in_registry
  FROM (SELECT DISTINCT carrier_icao FROM typed_legs WHERE carrier_icao IS NOT NULL) c
  LEFT JOIN (SELECT * FROM carriers WHERE icao IS NOT NULL AND icao <> '') r ON r.icao = c.carrier_icao
),
ghost_flights AS (
  SELECT carrier_icao, flight_number, count(*) AS occurrences,
         count(*) FILTER (WHERE flight_status = 'CANCELADO') AS cancelled,
         CAST(count(*) FILTER (WHERE flight_status = 'CANCELADO') AS DOUBLE) / count(*) AS cancel_share,
         count(actual_departure) AS with_actual_departure
  FROM typed_legs GROUP BY carrier_icao, flight_number
  HAVING count(*) >= 30 AND CAST(count(*) FILTER (WHERE flight_status = 'CANCELADO') AS DOUBLE) / count(*) >= 0.98
),
day_rates AS (
  SELECT sched_date AS day, count(*) AS legs, count(*) FILTER (WHERE flight_status = 'CANCELADO') AS cancelled,
         CAST(count(*) FILTER (WHERE flight_status = 'CANCELADO') AS DOUBLE) / count(*) AS rate
  FROM typed_legs WHERE sched_date IS NOT NULL GROUP BY sched_date HAVING count(*) >= 500
),
day_median AS (
  SELECT min(rate) FILTER (WHERE cd >= 0.5) AS median_rate
  FROM (SELECT rate, cume_dist() OVER (ORDER BY rate) AS cd FROM day_rates)
),
atypical_days AS (
  SELECT d.day, d.legs, d.cancelled, d.rate, m.median_rate,
         CASE WHEN m.median_rate = 0 THEN NULL ELSE d.rate / m.median_rate END AS times_median,
         d.rate > 3.0 * m.median_rate AS atypical
  FROM day_rates d CROSS JOIN day_median m
),
fact_base AS (
  SELECT t.*, g.carrier_icao IS NOT NULL AS ghost, coalesce(d.atypical, false) AS atypical_day,
         o.utc_offset AS o_off, o.latitude AS o_lat, o.longitude AS o_lon,
         ds.utc_offset AS d_off, ds.latitude AS d_lat, ds.longitude AS d_lon, ds.operates_at_night AS dest_operates_at_night
  FROM typed_legs t
  LEFT JOIN ghost_flights g ON g.carrier_icao = t.carrier_icao AND g.flight_number = t.flight_number
  LEFT JOIN atypical_days d ON d.day = t.sched_date AND d.atypical
  LEFT JOIN airport_dimension o ON o.airport_icao = t.origin_icao
  LEFT JOIN airport_dimension ds ON ds.airport_icao = t.dest_icao
),
fact_km AS (
  SELECT *,
    CASE WHEN o_lat IS NULL OR o_lon IS NULL OR d_lat IS NULL OR d_lon IS NULL THEN NULL
         ELSE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(d_lat - o_lat) / 2), 2)
              + cos(radians(o_lat)) * cos(radians(d_lat)) * pow(sin(radians(d_lon - o_lon) / 2), 2)))) END AS km_raw,
    sched_departure + to_hours(o_off + 3) AS local_departure,
    sched_arrival + to_hours(d_off + 3) AS local_arrival
  FROM fact_base
),
flight_fact AS (
  SELECT leg_id, carrier_icao, flight_number, origin_icao, dest_icao, origin_icao || ' - ' || dest_icao AS route,
    di_code, line_type,
    CASE WHEN line_type IN ('N', 'C') THEN 'domestic' WHEN line_type IN ('I', 'G') THEN 'international' END AS scope,
    CASE WHEN line_type IN ('C', 'G') THEN 'cargo' ELSE 'mixed' END AS nature,
    di_code = '0' AS scheduled, di_code = 'D' AS agency_duplicate, occurrence > 1 AS source_repeat,
    di_code = '0' AND occurrence = 1 AS in_punctuality, di_code IN ('0', '2') AND occurrence = 1 AS in_cancellation,
    ghost, flight_status = 'CANCELADO' AND NOT ghost AS operational_cancel, atypical_day,
    sched_departure, sched_date, hour(sched_departure) AS hour_brt,
    CAST(date_trunc('month', sched_departure) AS DATE) AS month_start,
    dayofweek(sched_departure) + 1 AS weekday_no,
    ['sunday', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday'][dayofweek(sched_departure) + 1] AS weekday_name,
    actual_departure, sched_arrival, actual_arrival,
    local_departure, hour(local_departure) AS local_hour_origin, local_arrival, hour(local_arrival) AS local_hour_dest,
    dep_delay_min, arr_delay_min, recovered_min, sched_duration_min, actual_duration_min,
    round(km_raw, 1) AS km,
    CASE WHEN km_raw IS NULL THEN NULL WHEN km_raw < 400 THEN 'short' WHEN km_raw < 1000 THEN 'medium'
         WHEN km_raw < 2000 THEN 'long' ELSE 'very_long' END AS distance_band,
    round(km_raw / NULLIF(sched_duration_min, 0) * 60, 1) AS planned_speed_kmh,
    CASE WHEN km_raw IS NULL OR sched_duration_min IS NULL OR sched_duration_min <= 0 THEN NULL
         ELSE km_raw / sched_duration_min * 60 < 200 OR km_raw / sched_duration_min * 60 > 950 END AS implausible_speed,
    CASE WHEN di_code = '0' AND dep_delay_min IS NOT NULL THEN dep_delay_min <= 15 END AS punctual_departure,
    CASE WHEN di_code = '0' AND arr_delay_min IS NOT NULL THEN arr_delay_min <= 15 END AS punctual_arrival,
    CASE WHEN arr_delay_min IS NULL THEN NULL WHEN arr_delay_min <= 15 THEN 'on_time' WHEN arr_delay_min <= 30 THEN 'light'
         WHEN arr_delay_min <= 60 THEN 'moderate' WHEN arr_delay_min <= 120 THEN 'severe' ELSE 'critical' END AS delay_class,
    recovered_min > 0 AND arr_delay_min <= 15 AS resolved,
    flight_status, flight_status = 'REALIZADO' AS flown, flight_status = 'CANCELADO' AS cancelled,
    dest_operates_at_night, fraction_marker, source_file
  FROM fact_km
),
rm_pop AS (
  SELECT * FROM flight_fact
  WHERE in_cancellation AND NOT ghost AND NOT agency_duplicate AND NOT source_repeat
    AND implausible_speed IS NOT TRUE AND month_start IS NOT NULL
),
rm_q AS (
  SELECT route, carrier_icao, month_start, scope,
         min(arr_delay_min) FILTER (WHERE cd >= 0.5) AS p50, min(arr_delay_min) FILTER (WHERE cd >= 0.9) AS p90
  FROM (SELECT route, carrier_icao, month_start, scope, arr_delay_min,
               cume_dist() OVER (PARTITION BY route, origin_icao, dest_icao, carrier_icao, month_start, scope ORDER BY arr_delay_min) AS cd
        FROM rm_pop WHERE arr_delay_min IS NOT NULL)
  GROUP BY ALL
),
rm_agg AS (
  SELECT route, origin_icao, dest_icao, carrier_icao, month_start, scope,
         max(distance_band) AS distance_band, max(km) AS km, count(*) AS legs,
         count(*) FILTER (WHERE flown) AS flown, count(*) FILTER (WHERE operational_cancel) AS cancellations,
         CAST(count(*) FILTER (WHERE punctual_arrival) AS DOUBLE) / NULLIF(count(punctual_arrival), 0) AS on_time_share,
         CAST(count(*) FILTER (WHERE operational_cancel) AS DOUBLE) / count(*) AS cancel_share,
         avg(arr_delay_min) AS mean_arr_delay
  FROM rm_pop GROUP BY ALL HAVING count(*) >= 20
),
route_month_kpi AS (
  SELECT a.route, a.origin_icao, a.dest_icao, a.carrier_icao, a.month_start, a.scope, a.distance_band, a.km, a.legs,
         a.flown, a.cancellations, a.on_time_share, a.cancel_share, a.mean_arr_delay,
         CAST(q.p50 AS INTEGER) AS p50_arr_delay, CAST(q.p90 AS INTEGER) AS p90_arr_delay,
         round(100 * (0.40 * coalesce(a.on_time_share, 0) + 0.30 * (1 - a.cancel_share)
               + 0.30 * (1 - least(greatest(coalesce(q.p90, 0), 0) / 120.0, 1))), 1) AS reliability_index
  FROM rm_agg a LEFT JOIN rm_q q
    ON q.route IS NOT DISTINCT FROM a.route AND q.carrier_icao IS NOT DISTINCT FROM a.carrier_icao
   AND q.month_start = a.month_start AND q.scope IS NOT DISTINCT FROM a.scope
),
daily_kpi AS (
  SELECT sched_date AS day, carrier_icao, scope, atypical_day, count(*) AS legs,
         count(*) FILTER (WHERE flown) AS flown, count(*) FILTER (WHERE operational_cancel) AS cancelled,
         count(*) FILTER (WHERE ghost) AS ghost_rows,
         count(*) FILTER (WHERE punctual_departure) AS punctual_departures, count(punctual_departure) AS evaluable_departures,
         count(*) FILTER (WHERE punctual_arrival) AS punctual_arrivals, count(punctual_arrival) AS evaluable_arrivals,
         avg(arr_delay_min) AS mean_arr_delay
  FROM flight_fact
  WHERE sched_date IS NOT NULL AND implausible_speed IS NOT TRUE AND NOT agency_duplicate AND NOT source_repeat
  GROUP BY ALL
),
ah_pop AS (
  SELECT * FROM flight_fact
  WHERE in_punctuality AND NOT atypical_day AND implausible_speed IS NOT TRUE AND hour_brt IS NOT NULL
),
ah_q AS (
  SELECT airport_icao, hour_brt, local_hour_origin, weekday_no, min(dep_delay_min) FILTER (WHERE cd >= 0.9) AS p90
  FROM (SELECT origin_icao AS airport_icao, hour_brt, local_hour_origin, weekday_no, dep_delay_min,
               cume_dist() OVER (PARTITION BY origin_icao, hour_brt, local_hour_origin, weekday_no ORDER BY dep_delay_min) AS cd
        FROM ah_pop WHERE dep_delay_min IS NOT NULL)
  GROUP BY ALL
),
airport_hour_kpi AS (
  SELECT a.*, CAST(q.p90 AS INTEGER) AS p90_dep_delay
  FROM (SELECT origin_icao AS airport_icao, hour_brt, local_hour_origin, weekday_name, weekday_no, count(*) AS legs,
               count(*) FILTER (WHERE punctual_departure) AS punctual_departures,
               count(punctual_departure) AS evaluable_departures,
               100.0 * count(*) FILTER (WHERE punctual_departure) / NULLIF(count(punctual_departure), 0) AS punctuality_pct,
               avg(dep_delay_min) AS mean_dep_delay
        FROM ah_pop GROUP BY ALL) a
  LEFT JOIN ah_q q ON q.airport_icao IS NOT DISTINCT FROM a.airport_icao AND q.hour_brt = a.hour_brt
   AND q.local_hour_origin IS NOT DISTINCT FROM a.local_hour_origin AND q.weekday_no = a.weekday_no
)
