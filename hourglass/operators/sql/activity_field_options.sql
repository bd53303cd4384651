WITH pg AS (
  SELECT file_path, batch_id, page, body FROM raw_pages
  WHERE entity = 'customfields' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arr AS (
  SELECT file_path, batch_id, page,
         CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'customfields')[1] || '"') AS JSON[]) AS a
  FROM pg
),
fields AS (
  SELECT a[i] AS v, batch_id, page, file_path, i AS position FROM arr, range(1, len(a) + 1) AS r(i)
),
first_field AS (
  SELECT v FROM fields
  WHERE lower(regexp_replace(v->>'name', '^\s+|\s+$', '', 'g')) = 'activity'
  ORDER BY batch_id, page, file_path, position LIMIT 1
),
opts AS (
  SELECT CASE WHEN json_type(v, '$.options') = 'ARRAY' THEN json_extract(v, '$.options')
              ELSE json_extract(v, '$.options.choices') END AS o
  FROM first_field
),
o AS (SELECT unnest(CAST(o AS JSON[])) AS x FROM opts)
SELECT COALESCE(x->>'id', x->>'value') AS option_key,
       COALESCE(NULLIF(x->>'label', ''), NULLIF(x->>'name', ''), x->>'value') AS label,
       x->>'color' AS color
FROM o
WHERE COALESCE(x->>'id', x->>'value') IS NOT NULL
