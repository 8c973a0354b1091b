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
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS idx,
       count(*) AS files
FROM docs GROUP BY label
