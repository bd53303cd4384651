WITH pg AS (
  SELECT file_path, batch_id, entity, page, body FROM raw_pages
  WHERE extract = 'full' AND entity IN ('projects', 'companies', 'projectcategories')
    AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arr AS (
  SELECT file_path, batch_id, entity, page,
         CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = entity)[1] || '"') AS JSON[]) AS a
  FROM pg
),
it AS (SELECT file_path, batch_id, entity, page, i AS position, a[i] AS v FROM arr, range(1, len(a) + 1) AS r(i)),
ref_names AS (
  SELECT batch_id, entity, TRY_CAST(v->>'id' AS BIGINT) AS id,
         arg_max_null(v->>'name', struct_pack(p := page, f := file_path, i := position)) AS name
  FROM it WHERE entity <> 'projects' AND TRY_CAST(v->>'id' AS BIGINT) IS NOT NULL
  GROUP BY ALL
),
proj AS (
  SELECT batch_id, v,
         COALESCE(v->>'status' = 'deleted', FALSE) OR NULLIF(v->>'deletedAt', '') IS NOT NULL AS deleted,
         COALESCE(NULLIF(TRY_CAST(v->>'categoryId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'category'->>'id' AS BIGINT), 0)) AS category_id,
         COALESCE(NULLIF(TRY_CAST(v->>'companyId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'company'->>'id' AS BIGINT), 0)) AS company_id
  FROM it WHERE entity = 'projects'
),
w AS (
  SELECT p.batch_id, p.category_id, p.company_id, c.name AS category_name, k.name AS client_name
  FROM proj p
  LEFT JOIN ref_names c ON c.entity = 'projectcategories' AND c.batch_id = p.batch_id AND c.id = p.category_id
  LEFT JOIN ref_names k ON k.entity = 'companies' AND k.batch_id = p.batch_id AND k.id = p.company_id
  WHERE NOT p.deleted
)
SELECT pulled.batch_id, pulled.n AS pulled, COALESCE(x.written, 0) AS written, COALESCE(x.with_client_ref, 0) AS with_client_ref,
       COALESCE(x.client_resolved, 0) AS client_resolved, COALESCE(x.with_category_ref, 0) AS with_category_ref,
       COALESCE(x.category_resolved, 0) AS category_resolved
FROM (SELECT batch_id, count(*) AS n FROM proj GROUP BY batch_id) pulled
LEFT JOIN (
  SELECT batch_id, count(*) AS written, count(company_id) AS with_client_ref, count(client_name) AS client_resolved,
         count(category_id) AS with_category_ref, count(category_name) AS category_resolved
  FROM w GROUP BY batch_id
) x ON x.batch_id = pulled.batch_id
