SELECT spec_id, endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CASE WHEN status IS NULL THEN 'transport_error'
            WHEN status < 200 OR status > 299 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN coalesce(json_type(body, CASE WHEN endpoint = 'news' THEN '$.articles' ELSE '$.items' END), '') <> 'ARRAY' THEN 'api_error'
            WHEN json_array_length(body, CASE WHEN endpoint = 'news' THEN '$.articles' ELSE '$.items' END) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       count(*) AS responses
FROM api_responses GROUP BY ALL
