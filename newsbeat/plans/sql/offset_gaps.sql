WITH offs AS (SELECT DISTINCT topic, partition, "offset" FROM messages),
steps AS (
  SELECT topic, partition, "offset",
         lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM offs
)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM steps WHERE "offset" - prev > 1
