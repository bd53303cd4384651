WITH pgc AS (
  SELECT body FROM raw_pages WHERE entity = 'projects' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
itc AS (
  SELECT unnest(CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'projects')[1] || '"')
                     AS JSON[])) AS v
  FROM pgc
),
st AS (
  SELECT TRY_CAST(v->>'id' AS BIGINT) AS project_id, lower(regexp_replace(v->>'status', '^\s+|\s+$', '', 'g')) AS status
  FROM itc
  WHERE NOT (COALESCE(v->>'status' = 'deleted', FALSE) OR NULLIF(v->>'deletedAt', '') IS NOT NULL)
)
SELECT s.bucket, st.status, count(DISTINCT st.project_id) AS projects, bool_or(s.in_scope) AS in_scope
FROM st JOIN (@task_scope@) s ON s.project_id = st.project_id
GROUP BY s.bucket, st.status
