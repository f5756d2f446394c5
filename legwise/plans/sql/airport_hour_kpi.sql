SELECT airport_icao, hour_brt, local_hour_origin, weekday_name, weekday_no, legs, punctual_departures,
       evaluable_departures, punctuality_pct, mean_dep_delay, p90_dep_delay
FROM airport_hour_kpi
