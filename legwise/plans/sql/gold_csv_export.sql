SELECT 'airport_dimension' AS table_name, (SELECT count(*) FROM airport_dimension) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM airport_dimension)) AS INTEGER) AS columns
UNION ALL
SELECT 'carrier_dimension' AS table_name, (SELECT count(*) FROM carrier_dimension) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM carrier_dimension)) AS INTEGER) AS columns
UNION ALL
SELECT 'daily_kpi' AS table_name, (SELECT count(*) FROM daily_kpi) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM daily_kpi)) AS INTEGER) AS columns
UNION ALL
SELECT 'route_month_kpi' AS table_name, (SELECT count(*) FROM route_month_kpi) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM route_month_kpi)) AS INTEGER) AS columns
UNION ALL
SELECT 'airport_hour_kpi' AS table_name, (SELECT count(*) FROM airport_hour_kpi) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM airport_hour_kpi)) AS INTEGER) AS columns
UNION ALL
SELECT 'ghost_flights' AS table_name, (SELECT count(*) FROM ghost_flights) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM ghost_flights)) AS INTEGER) AS columns
UNION ALL
SELECT 'atypical_days' AS table_name, (SELECT count(*) FROM atypical_days) AS rows_written, 1 AS file_count,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) * 0 + 1 FROM atypical_days)) AS INTEGER) AS columns
