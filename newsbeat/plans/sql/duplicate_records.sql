SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", timestampType)) = 1 AS identical
FROM messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
