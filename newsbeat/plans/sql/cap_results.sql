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
SELECT t.response_id, t.endpoint, CAST(t.n AS INTEGER) AS n_items,
       CAST(CASE WHEN s.max_results IS NULL THEN t.n ELSE least(t.n, greatest(s.max_results, 0)) END AS INTEGER) AS n_kept
FROM typed t JOIN fetch_specs s USING (spec_id)
