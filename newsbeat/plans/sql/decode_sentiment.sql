WITH firsts AS (
  SELECT request_id, CASE WHEN status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body) THEN
         CASE WHEN json_type(body, '$[0][0]') = 'OBJECT' AND json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'ARRAY'
                THEN json_extract(body, '$[0][0]')
              WHEN json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT' THEN json_extract(body, '$[0]') END END AS o FROM sentiment_replies
)
SELECT request_id,
       CASE WHEN json_type(o, '$.label') = 'VARCHAR' THEN o->>'label' ELSE 'neutral' END AS label,
       CASE WHEN json_type(o, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(o, '$.score') AS DOUBLE) ELSE 0.0 END AS score
FROM firsts
