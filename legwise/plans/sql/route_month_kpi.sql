SELECT * FROM route_month_kpi
