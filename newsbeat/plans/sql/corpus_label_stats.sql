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
SELECT label, count(*) AS files, count(DISTINCT text) AS distinct_texts,
       count(*) FILTER (WHERE NOT regexp_matches(text, '[^\x{0}-\x{20}]')) AS empty_files,
       count(*) FILTER (WHERE regexp_matches(text, '[^\x{0}-\x{7F}]')) AS non_ascii_files,
       avg(length(text)) AS avg_chars
FROM docs GROUP BY label
