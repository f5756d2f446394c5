SELECT 'rows_airport_dimension' AS "check", CAST(count(*) AS VARCHAR) AS value FROM airport_dimension
UNION ALL SELECT 'rows_carrier_dimension', CAST(count(*) AS VARCHAR) FROM carrier_dimension
UNION ALL SELECT 'rows_daily_kpi', CAST(count(*) AS VARCHAR) FROM daily_kpi
UNION ALL SELECT 'rows_route_month_kpi', CAST(count(*) AS VARCHAR) FROM route_month_kpi
UNION ALL SELECT 'rows_airport_hour_kpi', CAST(count(*) AS VARCHAR) FROM airport_hour_kpi
UNION ALL SELECT 'rows_ghost_flights', CAST(count(*) AS VARCHAR) FROM ghost_flights
UNION ALL SELECT 'rows_atypical_days', CAST(count(*) AS VARCHAR) FROM atypical_days
UNION ALL SELECT 'airports_in_registry', CAST(count(*) FILTER (WHERE in_registry) AS VARCHAR) FROM airport_dimension
UNION ALL SELECT 'airports_night_operation', CAST(count(*) FILTER (WHERE operates_at_night) AS VARCHAR) FROM airport_dimension
UNION ALL SELECT 'carriers_in_registry', CAST(count(*) FILTER (WHERE in_registry) AS VARCHAR) FROM carrier_dimension
UNION ALL SELECT 'airports_null_latitude', CAST(count(*) FILTER (WHERE latitude IS NULL) AS VARCHAR) FROM airport_dimension
UNION ALL SELECT 'airports_zero_coordinates', CAST(count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS VARCHAR) FROM airport_dimension
UNION ALL SELECT 'atypical_flagged', CAST(count(*) FILTER (WHERE atypical) AS VARCHAR) FROM atypical_days
UNION ALL SELECT 'daily_min_day', coalesce(strftime(min(day), '%Y-%m-%d'), '') FROM daily_kpi
UNION ALL SELECT 'daily_max_day', coalesce(strftime(max(day), '%Y-%m-%d'), '') FROM daily_kpi
UNION ALL SELECT 'ghost_pairs_departed', CAST(count(*) FILTER (WHERE with_actual_departure > 0) AS VARCHAR) FROM ghost_flights
