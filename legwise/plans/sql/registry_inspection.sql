SELECT registry_origin AS registry, count(*) AS rows, count(*) FILTER (WHERE icao IS NOT NULL AND icao <> '') AS with_key,
       count(DISTINCT CASE WHEN icao <> '' THEN icao END) AS distinct_keys, CAST(NULL AS BIGINT) AS with_coordinates,
       (SELECT TRY_CAST(NULLIF(regexp_extract(decode(r.line_bytes), '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)
          FROM registry_lines r WHERE r.source_file = c.source_file AND r.line_no = 1) AS published_on
FROM carriers c GROUP BY registry_origin, source_file
UNION ALL
SELECT 'aerodromes', count(*), count(*) FILTER (WHERE icao IS NOT NULL AND icao <> ''),
       count(DISTINCT CASE WHEN icao <> '' THEN icao END),
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL), max(published_on)
FROM aerodromes
