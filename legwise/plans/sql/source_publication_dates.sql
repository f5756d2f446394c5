SELECT source_file, kind, arg_min(TRY_CAST(NULLIF(regexp_extract(line, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE), line_no) AS published_on
FROM (
  SELECT source_file, line_no, line, 'legs' AS kind FROM leg_file_lines
  UNION ALL
  SELECT source_file, line_no, line, 'registry' FROM aero_text
  UNION ALL
  SELECT source_file, line_no, decode(line_bytes), 'registry' FROM registry_lines WHERE source_file <> 'aerodromes_public.csv'
) WHERE contains(line, 'Updated on')
GROUP BY source_file, kind
