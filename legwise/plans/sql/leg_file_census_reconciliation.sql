SELECT coalesce(p.source_file, r.source_file) AS source_file,
       coalesce(p.physical_lines, 0) AS physical_lines, coalesce(r.parsed_rows, 0) AS parsed_rows,
       coalesce(r.parsed_rows, 0) - coalesce(p.physical_lines, 0) AS difference,
       coalesce(r.parsed_rows, 0) - coalesce(p.physical_lines, 0) = 0 AS ok
FROM (SELECT source_file, count(*) - 2 AS physical_lines FROM leg_file_lines GROUP BY 1) p
FULL OUTER JOIN (SELECT source_file, count(*) AS parsed_rows FROM raw_legs GROUP BY 1) r ON p.source_file = r.source_file
