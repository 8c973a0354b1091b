WITH accepted AS (
  SELECT path, content,
         string_split(substr(path, 25), '/') AS parts
  FROM corpus_files
  WHERE starts_with(path, 'file:/data/topic-corpus/')
),
docs AS (
  SELECT path, parts[1] AS label, content AS text FROM accepted
  WHERE len(parts) = 2 AND parts[1] <> '' AND ends_with(parts[2], '.txt')
)
SELECT path,
       CASE WHEN NOT starts_with(path, 'file:/data/topic-corpus/') OR len(parts) <> 2 OR parts[1] = '' OR parts[2] = ''
              THEN 'wrong_depth'
            WHEN NOT ends_with(parts[2], '.txt') THEN 'not_txt'
            WHEN NOT regexp_matches(content, '[^\x{0}-\x{20}]') THEN 'empty'
            ELSE 'ok' END AS status
FROM (SELECT c.path, c.content, a.parts FROM corpus_files c LEFT JOIN accepted a USING (path))
