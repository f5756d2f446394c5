SELECT (SELECT sum(legs * cancel_pct) / NULLIF(sum(legs), 0)
          FROM (SELECT strftime(month_start, '%Y-%m') AS month, count(*) AS legs,
                       100.0 * count(*) FILTER (WHERE operational_cancel) / count(*) AS cancel_pct
                FROM flight_fact WHERE month_start IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 12)) AS weighted_cancel_pct,
       100.0 * coalesce((SELECT sum(cancelled) FROM ghost_flights), 0)
         / NULLIF((SELECT count(*) FROM typed_legs WHERE flight_status = 'CANCELADO'), 0) AS ghost_share_pct,
       (SELECT 100.0 * (count(*) - (count(*) FILTER (WHERE in_cancellation) - count(*) FILTER (WHERE ghost))) / NULLIF(count(*), 0)
          FROM flight_fact) AS outside_denominator_pct
