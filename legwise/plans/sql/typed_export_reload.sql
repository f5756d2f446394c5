SELECT 'airport_dimension' AS table_name, (SELECT count(*) FROM airport_dimension) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM airport_dimension)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'carrier_dimension' AS table_name, (SELECT count(*) FROM carrier_dimension) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM carrier_dimension)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'daily_kpi' AS table_name, (SELECT count(*) FROM daily_kpi) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM daily_kpi)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'route_month_kpi' AS table_name, (SELECT count(*) FROM route_month_kpi) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM route_month_kpi)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'airport_hour_kpi' AS table_name, (SELECT count(*) FROM airport_hour_kpi) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM airport_hour_kpi)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'ghost_flights' AS table_name, (SELECT count(*) FROM ghost_flights) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM ghost_flights)) AS BIGINT) AS null_cells
UNION ALL
SELECT 'atypical_days' AS table_name, (SELECT count(*) FROM atypical_days) AS rows_loaded,
       CAST((SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM atypical_days)) AS BIGINT) AS null_cells
