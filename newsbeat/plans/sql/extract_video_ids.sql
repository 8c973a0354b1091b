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
)
SELECT response_id, pos, e->'id'->>'videoId' AS video_id
FROM elems
WHERE endpoint = 'search' AND json_type(e, '$.id.kind') = 'VARCHAR' AND (e->'id'->>'kind') = 'youtube#video'
  AND json_type(e, '$.id.videoId') = 'VARCHAR' AND length(e->'id'->>'videoId') > 0
