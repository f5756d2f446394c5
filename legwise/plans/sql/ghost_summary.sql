SELECT count(*) AS ghost_pairs, coalesce(sum(occurrences), 0) AS ghost_rows, coalesce(sum(cancelled), 0) AS cancellations_removed,
       coalesce(sum(with_actual_departure), 0) AS ever_departed,
       CAST(coalesce(sum(cancelled), 0) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM typed_legs WHERE flight_status = 'CANCELADO'), 0) AS share_of_cancellations
FROM ghost_flights
