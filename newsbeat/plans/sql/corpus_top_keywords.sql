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
toks AS (
  SELECT path, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                           lambda t: t <> '' AND NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t)) AS tokens
  FROM docs
),
tf AS (
  SELECT path, term, count(*) AS tf FROM (SELECT path, unnest(tokens) AS term FROM toks) GROUP BY ALL
),
stats AS (
  SELECT term, sum(tf) AS cf, count(*) AS df FROM tf GROUP BY term HAVING count(*) >= 2
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY cf DESC, term) - 1 AS INTEGER) AS idx, term, cf, df,
         ln(((SELECT count(*) FROM docs) + 1.0) / (df + 1.0)) AS idf
  FROM stats QUALIFY idx < 262144
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(tf * idf, 9) DESC, idx) AS INTEGER) AS pos,
       term
FROM tf JOIN vocab USING (term) QUALIFY pos <= 3
