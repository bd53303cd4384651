WITH pg AS (
  SELECT file_path, batch_id, page, body FROM raw_pages
  WHERE entity = 'budgets' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arr AS (
  SELECT file_path, batch_id, page,
         CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'budgets')[1] || '"') AS JSON[]) AS a
  FROM pg
),
it AS (
  SELECT file_path, batch_id, page, a[i] AS v, i - 1 AS position FROM arr, range(1, len(a) + 1) AS r(i)
),
b AS (
  SELECT *, COALESCE(NULLIF(TRY_CAST(v->>'projectId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'project'->>'id' AS BIGINT), 0)) AS project_id
  FROM it
)
SELECT project_id, TRY_CAST(v->>'id' AS BIGINT) AS budget_id, v->>'type' AS budget_type,
       CASE WHEN COALESCE(v->>'type', '') <> 'TIME' THEN TRY_CAST(v->>'capacity' AS DOUBLE) / 100 END AS capacity,
       CASE WHEN COALESCE(v->>'type', '') <> 'TIME' THEN TRY_CAST(v->>'capacityUsed' AS DOUBLE) / 100 END AS capacity_used,
       v->>'startDate' AS start_date_text
FROM b
WHERE project_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, project_id
                           ORDER BY COALESCE(v->>'status' = 'ACTIVE', FALSE) DESC, COALESCE(v->>'startDate', '') DESC,
                                    batch_id, page, file_path, position) = 1
