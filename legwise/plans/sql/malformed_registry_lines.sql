SELECT source_file, line_no, CAST(len(string_split(decode(line_bytes), '";"')) AS INTEGER) AS fields, decode(line_bytes) AS content
FROM registry_lines
WHERE source_file IN ('carriers_national.csv', 'carriers_foreign.csv') AND starts_with(decode(line_bytes), '"')
  AND len(string_split(decode(line_bytes), '";"')) <> 13
