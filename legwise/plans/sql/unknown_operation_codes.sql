SELECT u.domain, u.code, count(*) AS legs
FROM (SELECT 'codigo_di' AS domain, di_code AS code FROM typed_legs WHERE di_code IS NOT NULL
      UNION ALL SELECT 'codigo_tipo_linha', line_type FROM typed_legs WHERE line_type IS NOT NULL) u
WHERE NOT EXISTS (SELECT 1 FROM operation_codes o WHERE o.domain = u.domain AND o.code = u.code)
GROUP BY u.domain, u.code
