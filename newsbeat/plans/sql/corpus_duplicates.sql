WITH accepted AS (
  SELECT path, content,
         string_split(substr(path, 25), '/') AS parts
  FROM corpus_files
  WHERE starts_with(path, 'file:/data/topic-corpus/')
),
docs AS (
  SELECT path, parts[1] AS label, content AS text FROM accepted
  WHERE len(parts) = 2 AND parts[1] <> '' AND ends_with(parts[2], '.txt')
),
groups AS (
  SELECT text, count(*) AS copies, min(path) AS first_path, count(DISTINCT label) AS labels
  FROM docs GROUP BY text HAVING count(*) >= 2
)
SELECT d.path, g.first_path, g.copies, g.labels FROM docs d JOIN groups g USING (text)
