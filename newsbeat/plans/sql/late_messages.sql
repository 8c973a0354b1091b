WITH rec AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM messages),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rec
)
SELECT topic, partition, "offset", "timestamp",
       CAST(floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM prior WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
