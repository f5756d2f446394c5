SELECT dest_operates_at_night, count(*) AS legs, count(*) FILTER (WHERE operational_cancel) AS cancellations,
       100.0 * count(*) FILTER (WHERE operational_cancel) / count(*) AS rate_pct
FROM flight_fact WHERE in_cancellation AND NOT ghost GROUP BY ALL
