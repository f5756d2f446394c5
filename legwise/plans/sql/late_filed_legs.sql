SELECT source_file, count(*) AS legs,
       count(*) FILTER (WHERE sched_date < fm) AS earlier_month,
       count(*) FILTER (WHERE sched_date > last_day(fm)) AS later_month,
       CAST(max(date_diff('day', sched_date, fm)) FILTER (WHERE sched_date < fm) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(strptime(regexp_extract(source_file, 'legs_(\d{6})', 1) || '01', '%Y%m%d') AS DATE) AS fm
      FROM typed_legs WHERE sched_date IS NOT NULL)
GROUP BY source_file
