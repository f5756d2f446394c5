SELECT count(*) AS recovered_any, count(*) FILTER (WHERE arr_delay_min <= 0) AS on_time_or_early,
       count(*) FILTER (WHERE arr_delay_min > 0) AS still_late, count(*) FILTER (WHERE arr_delay_min > 15) AS late_over_15
FROM flight_fact WHERE recovered_min > 0
