WITH pg AS (
  SELECT body FROM raw_pages WHERE entity = 'people' AND extract = 'full' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
it AS (
  SELECT unnest(CAST(json_extract(body, '$."' || list_filter(json_keys(body), lambda k: lower(k) = 'people')[1] || '"')
                     AS JSON[])) AS v
  FROM pg
),
n AS (
  SELECT v, v->>'firstName' AS first_name, v->>'lastName' AS last_name,
         NULLIF(regexp_replace(v->>'firstName', '^[\s\x{00a0}\x{2000}-\x{200a}\x{3000}]+|[\s\x{00a0}\x{2000}-\x{200a}\x{3000}]+$', '', 'g'), '') AS f,
         NULLIF(regexp_replace(v->>'lastName', '^[\s\x{00a0}\x{2000}-\x{200a}\x{3000}]+|[\s\x{00a0}\x{2000}-\x{200a}\x{3000}]+$', '', 'g'), '') AS l
  FROM it
)
SELECT TRY_CAST(v->>'id' AS BIGINT) AS user_id, first_name, last_name,
       NULLIF(concat_ws(' ', f, l), '') AS full_name,
       v->>'type' AS user_type,
       COALESCE(NULLIF(TRY_CAST(v->>'companyId' AS BIGINT), 0), NULLIF(TRY_CAST(v->'company'->>'id' AS BIGINT), 0)) AS company_id,
       TRY_CAST(v->>'deleted' AS BOOLEAN) AS is_deleted,
       TRY_CAST(v->>'userCost' AS DOUBLE) / 100 AS user_cost,
       TRY_CAST(v->>'userRate' AS DOUBLE) / 100 AS user_rate,
       (SELECT as_of FROM clock) AS synced_at
FROM n
