WITH pg AS (
  SELECT body FROM raw_pages WHERE entity = 'projects' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
it AS (
  SELECT unnest(CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'projects')[1] || '"')
                     AS JSON[])) AS v
  FROM pg
),
p0 AS (
  SELECT TRY_CAST(v->>'id' AS BIGINT) AS project_id,
         lower(regexp_replace(v->>'status', '^\s+|\s+$', '', 'g')) AS status,
         CAST(timezone('UTC', TRY_CAST(v->>'archivedAt' AS TIMESTAMPTZ)) AS DATE) AS d
  FROM it
  WHERE NOT (COALESCE(v->>'status' = 'deleted', FALSE) OR NULLIF(v->>'deletedAt', '') IS NOT NULL)
),
p1 AS (
  SELECT project_id,
         CASE WHEN d >= DATE '1900-01-01' AND d >= DATE '2026-01-01' THEN 'archived_after_cutoff'
              WHEN d >= DATE '1900-01-01' THEN 'archived_before_cutoff'
              WHEN COALESCE(status = 'active', FALSE) THEN 'never_archived_active'
              ELSE 'never_archived_other' END AS bucket
  FROM p0
)
SELECT project_id, min(bucket) AS bucket,
       bool_or(bucket IN ('archived_after_cutoff', 'never_archived_active')) AS in_scope
FROM p1
GROUP BY project_id
