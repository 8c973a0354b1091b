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
videos AS (
  SELECT response_id AS search_response_id, pos AS video_pos, spec_id, fetched_at AS search_at,
         e->'id'->>'videoId' AS video_id FROM elems
  WHERE endpoint = 'search' AND json_type(e, '$.id.kind') = 'VARCHAR' AND (e->'id'->>'kind') = 'youtube#video'
    AND json_type(e, '$.id.videoId') = 'VARCHAR' AND length(e->'id'->>'videoId') > 0
),
chosen AS (
  SELECT v.search_response_id, v.video_pos, v.video_id, r.response_id AS comment_response_id
  FROM videos v JOIN api_responses r
    ON r.endpoint = 'comments' AND r.spec_id = v.spec_id AND r.video_id = v.video_id
   AND r.fetched_at >= v.search_at AND r.fetched_at < v.search_at + INTERVAL 60 SECOND
  QUALIFY row_number() OVER (PARTITION BY v.search_response_id, v.video_pos ORDER BY r.fetched_at, r.response_id) = 1
)
SELECT c.search_response_id, c.video_pos, c.video_id, c.comment_response_id, el.pos,
       el.e->'snippet'->'topLevelComment'->'snippet'->>'textOriginal' AS text
FROM chosen c JOIN elems el ON el.response_id = c.comment_response_id
WHERE el.endpoint = 'comments' AND json_type(e, '$.snippet.topLevelComment.snippet.textOriginal') = 'VARCHAR'
  AND length(e->'snippet'->'topLevelComment'->'snippet'->>'textOriginal') > 0
