WITH pg AS (
  SELECT body FROM raw_pages WHERE entity = 'tasks' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
it AS (
  SELECT unnest(CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'tasks')[1] || '"')
                     AS JSON[])) AS v
  FROM pg
)
SELECT TRY_CAST(v->>'id' AS BIGINT) AS task_id,
       COALESCE(NULLIF(TRY_CAST(v->'tasklist'->'meta'->>'projectId' AS BIGINT), 0),
                NULLIF(TRY_CAST(v->>'projectId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'project'->>'id' AS BIGINT), 0)) AS project_id,
       COALESCE(NULLIF(TRY_CAST(v->>'tasklistId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'tasklist'->>'id' AS BIGINT), 0)) AS tasklist_id,
       v->'tasklist'->'meta'->>'name' AS tasklist_name,
       NULLIF(TRY_CAST(v->>'parentTaskId' AS BIGINT), 0) AS parent_task_id,
       COALESCE(NULLIF(TRY_CAST(v->>'sequenceId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'sequence'->>'id' AS BIGINT), 0)) AS sequence_id,
       v->>'status' AS status,
       TRY_CAST(v->>'estimateMinutes' AS BIGINT) AS estimate_minutes,
       COALESCE(CASE WHEN json_type(v, '$.assigneeUserIds') = 'ARRAY' THEN
                list_transform(CAST(json_extract(v, '$.assigneeUserIds') AS JSON[]),
                               lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT)) END, []) AS assignee_user_ids,
       NULLIF(v->>'deletedAt', '') IS NOT NULL AS is_deleted,
       COALESCE(NULLIF(TRY_CAST(v->>'createdByUserId' AS BIGINT), 0), NULLIF(TRY_CAST(v->>'createdBy' AS BIGINT), 0)) AS created_by,
       TRY_CAST(COALESCE(NULLIF(v->>'updatedAt', ''), NULLIF(v->>'dateUpdated', '')) AS TIMESTAMPTZ) AS updated_at,
       (SELECT as_of FROM clock) AS synced_at
FROM it
