-- Rows per UTC event day and landed day, where the two differ.
WITH d AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER), '%Y-%m-%d') AS event_day, day
  FROM auction_log WHERE eventTimestamp IS NOT NULL
)
SELECT event_day, day, count(*) AS rows FROM d WHERE event_day <> day GROUP BY ALL
