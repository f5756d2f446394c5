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
), s4 AS (
  SELECT *, regexp_extract(t, '(?i)\b(DROP|DELETE|INSERT|UPDATE|ALTER|TRUNCATE|CREATE|MERGE|GRANT|REVOKE|COPY|VACUUM|OPTIMIZE|CALL|USE)\b', 1) AS fw,
         regexp_extract(t, '(?i)\bLIMIT\s+(\d+)\s*$', 1) AS lim
  FROM s3
), s5 AS (
  SELECT *,
         CASE WHEN g IS NULL THEN 'no_sql'
              WHEN contains(t, ';') THEN 'multiple_statements'
              WHEN NOT regexp_matches(t, '(?i)^(SELECT|WITH)\b') THEN 'not_read_only'
              WHEN fw <> '' THEN 'forbidden_word'
              WHEN regexp_matches(t, '(?i)(\binformation_schema\b|\bsystem\.)') THEN 'system_catalog'
              ELSE 'ok' END AS reason
  FROM s4
)
SELECT request_id, reason = 'ok' AS accepted, reason, CASE WHEN reason = 'forbidden_word' THEN fw END AS forbidden,
       CASE WHEN reason <> 'ok' THEN NULL
            WHEN lim = '' THEN t || chr(10) || 'LIMIT 500'
            WHEN length(ltrim(lim, '0')) > 3 OR CAST(lim AS HUGEINT) > 500 THEN regexp_replace(t, '(?i)\bLIMIT\s+(\d+)\s*$', 'LIMIT 500')
            ELSE t END AS normalized_sql
FROM s5
