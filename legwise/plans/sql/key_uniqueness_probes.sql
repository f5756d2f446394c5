SELECT 'business_key' AS probe, count(*) AS duplicate_groups FROM (
  SELECT 1 FROM typed_legs WHERE sched_departure IS NOT NULL
  GROUP BY carrier_icao, flight_number, origin_icao, dest_icao, sched_departure HAVING count(*) > 1)
UNION ALL
SELECT 'content_hash', count(*) FROM (SELECT 1 FROM typed_legs GROUP BY leg_hash HAVING count(*) > 1)
UNION ALL
SELECT 'technical_id', count(*) FROM (SELECT 1 FROM typed_legs GROUP BY leg_id HAVING count(*) > 1)
