SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM messages GROUP BY topic, partition
