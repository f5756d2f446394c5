WITH req AS (
  SELECT request_id, any_value(error_text) AS e FROM agent_requests WHERE error_text IS NOT NULL GROUP BY request_id
), secrets AS (
  SELECT list(key_value ORDER BY key_name) AS s FROM service_keys WHERE length(key_value) >= 8
), folded AS (
  SELECT request_id,
         list_reduce(list_prepend({'t': e, 'n': 0}, list_transform(coalesce(s, []), lambda x: {'t': x, 'n': -1})),
                     lambda acc, x: {'t': replace(acc.t, x.t, '[oculto]'),
                                     'n': acc.n + CAST((length(acc.t) - length(replace(acc.t, x.t, ''))) / length(x.t) AS INTEGER)}) AS r
  FROM req, secrets
)
SELECT request_id, r.t AS redacted, CAST(r.n AS INTEGER) AS replacements FROM folded
