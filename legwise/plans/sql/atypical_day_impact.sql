SELECT 100.0 * sum(cancelled) / NULLIF(sum(legs), 0) AS overall_pct,
       100.0 * sum(cancelled) FILTER (WHERE NOT atypical) / NULLIF(sum(legs) FILTER (WHERE NOT atypical), 0) AS normal_days_pct
FROM atypical_days
