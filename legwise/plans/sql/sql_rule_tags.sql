WITH req AS (
  SELECT request_id, any_value(generated_sql) AS g FROM agent_requests WHERE generated_sql IS NOT NULL GROUP BY request_id
), rules(rule, pat) AS (
  VALUES ('R1', '(?i)\b(entra_em_cancelamento|entra_em_pontualidade)\b'), ('R2', '(?i)\bcancelamento_operacional\b'),
         ('RAW', '(?i)\bvoo_cancelado\b'), ('R3', '(?i)\bhora_local_origem\b'), ('R4', '(?i)\bsuspeita_erro_horario\b'),
         ('R5', '(?i)\bdia_atipico\b'), ('R6', '(?i)\bpercentile')
)
SELECT rules.rule, count(req.request_id) AS requests
FROM rules LEFT JOIN req ON regexp_matches(req.g, rules.pat)
GROUP BY rules.rule
