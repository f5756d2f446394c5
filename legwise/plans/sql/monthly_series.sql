SELECT strftime(month_start, '%Y-%m') AS month, count(*) AS legs, count(*) FILTER (WHERE operational_cancel) AS cancellations,
       100.0 * count(*) FILTER (WHERE operational_cancel) / count(*) AS cancel_pct,
       100.0 * count(*) FILTER (WHERE punctual_arrival) / NULLIF(count(punctual_arrival), 0) AS on_time_pct
FROM flight_fact WHERE month_start IS NOT NULL GROUP BY 1
