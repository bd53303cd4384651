WITH cfp AS (
  SELECT file_path, batch_id, page,
         CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'customfields')[1] || '"') AS JSON[]) AS a
  FROM raw_pages
  WHERE entity = 'customfields' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (SELECT a[i] AS v, batch_id, page, file_path, i AS position FROM cfp, range(1, len(a) + 1) AS r(i)),
field AS (
  SELECT TRY_CAST(v->>'id' AS BIGINT) AS field_id, v FROM fields
  WHERE lower(regexp_replace(v->>'name', '^\s+|\s+$', '', 'g')) = 'activity'
  ORDER BY batch_id, page, file_path, position LIMIT 1
),
opts AS (
  SELECT COALESCE(x->>'id', x->>'value') AS option_key,
         COALESCE(NULLIF(x->>'label', ''), NULLIF(x->>'name', ''), x->>'value') AS label
  FROM field, unnest(CAST(CASE WHEN json_type(v, '$.options') = 'ARRAY' THEN json_extract(v, '$.options')
                                ELSE json_extract(v, '$.options.choices') END AS JSON[])) AS u(x)
),
tp AS (
  SELECT file_path, batch_id, page, body FROM raw_pages
  WHERE entity = 'tasks' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
seen AS (
  SELECT TRY_CAST(t->>'id' AS BIGINT) AS task_id,
         json_type(body, '$.included.customfieldTasks') IS NOT NULL AS has_block
  FROM tp, unnest(CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'tasks')[1] || '"')
                       AS JSON[])) AS u(t)
),
blocks AS (
  SELECT batch_id, page, file_path, json_extract(body, '$.included.customfieldTasks') AS b
  FROM tp WHERE json_type(body, '$.included.customfieldTasks') IN ('OBJECT', 'ARRAY')
),
entries AS (
  SELECT batch_id, page, file_path, e
  FROM blocks, unnest(CASE WHEN json_type(b) = 'ARRAY' THEN CAST(b AS JSON[]) ELSE CAST(json_extract(b, '$.*') AS JSON[]) END) AS u(e)
),
vals AS (
  SELECT batch_id, page, file_path,
         COALESCE(TRY_CAST(e->'customfield'->>'id' AS BIGINT), TRY_CAST(e->>'customfieldId' AS BIGINT)) AS cf_id,
         COALESCE(TRY_CAST(e->>'taskId' AS BIGINT), TRY_CAST(e->'task'->>'id' AS BIGINT)) AS task_id,
         CASE WHEN json_type(e, '$.value') = 'OBJECT'
              THEN COALESCE(NULLIF(e->'value'->>'label', ''), NULLIF(e->'value'->>'name', ''), e->'value'->>'value')
              ELSE COALESCE(o.label, e->>'value') END AS label
  FROM entries LEFT JOIN opts o ON o.option_key = e->>'value'
),
side AS (
  SELECT task_id, arg_max_null(label, struct_pack(b := batch_id, p := page, f := file_path)) AS label
  FROM vals JOIN field ON vals.cf_id = field.field_id
  WHERE task_id IS NOT NULL
  GROUP BY task_id
)
SELECT s0.task_id, CASE WHEN s0.sideloaded THEN side.label END AS activity
FROM (SELECT task_id, bool_or(has_block) AS sideloaded FROM seen GROUP BY task_id) s0
LEFT JOIN side ON side.task_id = s0.task_id
