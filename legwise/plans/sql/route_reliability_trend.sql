SELECT r.route, r.carrier_icao, r.scope, r.month_start, r.legs, r.on_time_share, r.reliability_index,
       b.month_start AS previous_month,
       r.on_time_share - b.on_time_share AS on_time_share_change,
       r.reliability_index - b.reliability_index AS index_change
FROM route_month_kpi r LEFT JOIN route_month_kpi b
  ON b.month_start = r.month_start - INTERVAL 1 MONTH AND b.route = r.route
 AND b.origin_icao = r.origin_icao AND b.dest_icao = r.dest_icao
 AND b.carrier_icao IS NOT DISTINCT FROM r.carrier_icao AND b.scope IS NOT DISTINCT FROM r.scope
