WITH pairs AS (
  SELECT regexp_replace(lower(client_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name_key, company_id, client_name,
         count(*) AS projects,
         COALESCE(sum((SELECT sum(x.minutes) FROM timelogs x WHERE x.project_id = p.project_id)), 0) / 60 AS hours,
         COALESCE(sum(budget_capacity) FILTER (WHERE category_name = 'Monthly Close' AND budget_type = 'FINANCIAL'
                                               AND budget_capacity > 0), 0) AS budget
  FROM p WHERE company_id IS NOT NULL AND client_name IS NOT NULL GROUP BY ALL
)
SELECT a.*, EXISTS (SELECT 1 FROM pairs b WHERE b.client_name = a.client_name AND b.company_id <> a.company_id) AS same_text
FROM pairs a
WHERE (SELECT count(*) FROM pairs b WHERE b.name_key = a.name_key) > 1
