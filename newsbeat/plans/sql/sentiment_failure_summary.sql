SELECT CAST(timezone('UTC', replied_at) AS DATE) AS day,
       CASE WHEN status IS NULL THEN 'transport_error'
            WHEN status < 200 OR status > 299 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) = 'OBJECT' AND json_extract(body, '$.error') IS NOT NULL THEN 'error_object'
            WHEN (CASE WHEN status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body) THEN
         CASE WHEN json_type(body, '$[0][0]') = 'OBJECT' AND json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'ARRAY'
                THEN json_extract(body, '$[0][0]')
              WHEN json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT' THEN json_extract(body, '$[0]') END END) IS NOT NULL THEN 'ok'
            ELSE 'no_result' END AS outcome,
       count(*) AS replies
FROM sentiment_replies GROUP BY ALL
