WITH pg AS (
  SELECT file_path, body FROM raw_pages
  WHERE entity = 'timelogs' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arr AS (
  SELECT file_path, json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'timelogs')[1] || '"') AS a
  FROM pg
),
it AS (SELECT unnest(CAST(a AS JSON[])) AS v FROM arr WHERE a IS NOT NULL),
f AS (
  SELECT v,
         COALESCE(TRY_CAST(v->>'deleted' AS BOOLEAN), FALSE) OR NULLIF(v->>'deletedAt', '') IS NOT NULL AS deleted,
         COALESCE(
           CASE WHEN json_type(v, '$.tagIds') = 'ARRAY' THEN
             list_transform(CAST(json_extract(v, '$.tagIds') AS JSON[]), lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT)) END,
           CASE WHEN json_type(v, '$.tags') = 'ARRAY' THEN
             list_transform(CAST(json_extract(v, '$.tags') AS JSON[]), lambda x: TRY_CAST(x->>'id' AS BIGINT)) END,
           []) AS raw_tags
  FROM it
),
g AS (
  SELECT *, list_sort(list_distinct(list_filter(raw_tags, lambda x: x IS NOT NULL))) AS tags FROM f WHERE NOT deleted
)
SELECT TRY_CAST(v->>'id' AS BIGINT) AS timelog_id,
       COALESCE(NULLIF(TRY_CAST(v->>'taskId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'task'->>'id' AS BIGINT), 0)) AS task_id,
       COALESCE(NULLIF(TRY_CAST(v->>'projectId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'project'->>'id' AS BIGINT), 0)) AS project_id,
       COALESCE(NULLIF(TRY_CAST(v->>'userId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'user'->>'id' AS BIGINT), 0)) AS user_id,
       TRY_CAST(substr(v->>'timeLogged', 1, 10) AS DATE) AS log_date,
       TRY_CAST(v->>'minutes' AS BIGINT) AS minutes,
       round(TRY_CAST(v->>'minutes' AS BIGINT) / 60, 4) AS hours,
       COALESCE(TRY_CAST(v->>'isBillable' AS BOOLEAN), TRY_CAST(v->>'billable' AS BOOLEAN)) AS is_billable,
       TRY_CAST(v->>'billableRate' AS DOUBLE) AS billable_rate,
       tags AS tag_ids,
       list_contains(tags, 5500001) AS is_oosoob,
       NULLIF(COALESCE(TRY_CAST(v->>'editedByUserId' AS BIGINT), TRY_CAST(v->>'updatedBy' AS BIGINT),
                       TRY_CAST(v->'updatedBy'->>'id' AS BIGINT)), 0) AS edited_by_user_id,
       (SELECT as_of FROM clock) AS synced_at
FROM g
