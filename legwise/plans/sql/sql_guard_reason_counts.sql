WITH req AS (
  SELECT request_id, any_value(generated_sql) AS g FROM agent_requests GROUP BY request_id
), s1 AS (
  SELECT request_id, g, regexp_replace(g, '^\s+|\s+$', '', 'g') AS t FROM req
), s2 AS (
  SELECT request_id, g,
         CASE WHEN starts_with(t, '```')
              THEN regexp_replace(regexp_replace(regexp_replace(t, '(?i)^```(?:sql)?\s*', ''), '\s*```$', ''), '^\s+|\s+$', '', 'g')
              ELSE t END AS t
  FROM s1
), s3 AS (
  SELECT request_id, g,
         CASE WHEN ends_with(t, ';') THEN regexp_replace(left(t, length(t) - 1), '^\s+|\s+$', '', 'g') ELSE t END AS t
  FROM s2
), s5 AS (
  SELECT request_id,
         CASE WHEN g IS NULL THEN 'no_sql'
              WHEN contains(t, ';') THEN 'multiple_statements'
              WHEN NOT regexp_matches(t, '(?i)^(SELECT|WITH)\b') THEN 'not_read_only'
              WHEN regexp_matches(t, '(?i)\b(DROP|DELETE|INSERT|UPDATE|ALTER|TRUNCATE|CREATE|MERGE|GRANT|REVOKE|COPY|VACUUM|OPTIMIZE|CALL|USE)\b') THEN 'forbidden_word'
              WHEN regexp_matches(t, '(?i)(\binformation_schema\b|\bsystem\.)') THEN 'system_catalog'
              ELSE 'ok' END AS reason
  FROM s3
)
SELECT reason, reason = 'ok' AS accepted, count(DISTINCT request_id) AS requests,
       CAST(count(DISTINCT request_id) AS DOUBLE) / (SELECT count(*) FROM s5) AS share
FROM s5 GROUP BY reason
