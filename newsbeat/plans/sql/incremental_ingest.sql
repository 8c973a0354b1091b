WITH arrays AS (
  SELECT r.*, CASE WHEN endpoint = 'news' THEN '$.articles' ELSE '$.items' END AS apath
  FROM api_responses r
  WHERE body IS NOT NULL AND json_valid(body)
),
typed AS (
  SELECT *, CAST(json_array_length(body, apath) AS BIGINT) AS n FROM arrays
  WHERE json_type(body, apath) = 'ARRAY'
),
elems AS (
  SELECT response_id, spec_id, endpoint, video_id, fetched_at, n,
         CAST(i + 1 AS INTEGER) AS pos, json_extract(body, apath || '[' || i || ']') AS e
  FROM (SELECT *, unnest(range(n)) AS i FROM typed)
),
messages_out AS (
  SELECT el.response_id, el.pos, s.query AS key, el.spec_id, el.fetched_at,
         CASE WHEN el.endpoint = 'news'
              THEN '[NEWS ' || s.name || '] ' || coalesce(e->>'title', '') || ' ' || chr(10) || ' ' || coalesce(e->>'description', '')
              ELSE '[YTB ' || s.name || '] ' || (e->'snippet'->'topLevelComment'->'snippet'->>'textOriginal') END AS value
  FROM elems el JOIN fetch_specs s USING (spec_id)
  WHERE (s.max_results IS NULL OR el.pos <= s.max_results)
    AND (el.endpoint = 'news' OR (el.endpoint = 'comments' AND json_type(e, '$.snippet.topLevelComment.snippet.textOriginal') = 'VARCHAR'
  AND length(e->'snippet'->'topLevelComment'->'snippet'->>'textOriginal') > 0))
)
SELECT response_id, pos, spec_id, key, value FROM messages_out
QUALIFY row_number() OVER (PARTITION BY spec_id, value ORDER BY fetched_at, response_id, pos) = 1
