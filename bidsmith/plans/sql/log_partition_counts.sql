-- Rows, distinct rows, late rows and rows without event time per landed day and hour.
WITH d AS (SELECT *, count(*) AS n FROM auction_log GROUP BY ALL)
SELECT day, hour, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
  COALESCE(sum(n) FILTER (WHERE DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER) < CAST(day AS DATE)), 0)::BIGINT AS late_rows,
  COALESCE(sum(n) FILTER (WHERE eventTimestamp IS NULL), 0)::BIGINT AS no_time_rows
FROM d GROUP BY day, hour
