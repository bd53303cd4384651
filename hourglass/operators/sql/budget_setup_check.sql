SELECT CASE WHEN category_name = 'Monthly Close' AND budget_type = 'FINANCIAL' AND budget_capacity > 0 THEN 'with_target'
            WHEN category_name = 'Monthly Close' THEN 'without_target'
            ELSE 'outside_category' END AS finding,
       project_id, client_name, CAST(NULL AS BIGINT[]) AS project_ids
FROM p
WHERE archived_at IS NULL
  AND (category_name = 'Monthly Close' OR (budget_type = 'FINANCIAL' AND budget_capacity > 0))
UNION ALL
SELECT 'multiple_per_client', NULL, client_name, list_sort(list(project_id))
FROM p
WHERE category_name = 'Monthly Close' AND budget_type = 'FINANCIAL' AND budget_capacity > 0 AND client_name IS NOT NULL
GROUP BY client_name
HAVING count(*) >= 2
