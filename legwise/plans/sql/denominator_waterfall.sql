SELECT 'A' AS step, count(*) AS legs, count(*) FILTER (WHERE cancelled) AS cancelled,
       100.0 * count(*) FILTER (WHERE cancelled) / NULLIF(count(*), 0) AS cancel_pct FROM flight_fact
UNION ALL
SELECT 'B', count(*), count(*) FILTER (WHERE cancelled), 100.0 * count(*) FILTER (WHERE cancelled) / NULLIF(count(*), 0)
FROM flight_fact WHERE in_cancellation
UNION ALL
SELECT 'C', count(*), count(*) FILTER (WHERE cancelled), 100.0 * count(*) FILTER (WHERE cancelled) / NULLIF(count(*), 0)
FROM flight_fact WHERE in_cancellation AND NOT ghost
UNION ALL
SELECT 'D', count(*), count(*) FILTER (WHERE cancelled), 100.0 * count(*) FILTER (WHERE cancelled) / NULLIF(count(*), 0)
FROM flight_fact WHERE in_cancellation AND NOT ghost AND NOT atypical_day
