WITH req AS (
  SELECT request_id, any_value(question) AS q FROM agent_requests GROUP BY request_id
), n AS (
  SELECT request_id, q,
         regexp_replace(regexp_replace(q, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS normalized
  FROM req
)
SELECT request_id, normalized, CAST(length(normalized) AS INTEGER) AS length,
       CASE WHEN q IS NULL THEN 'not_text' WHEN length(normalized) < 3 THEN 'too_short'
            WHEN length(normalized) > 500 THEN 'too_long' ELSE 'ok' END AS verdict
FROM n
