-- Winning plus losing rows per network before and after duplicate removal.
WITH rows AS (SELECT * FROM {winning_bids} AS w UNION ALL SELECT * FROM {losing_bids} AS l),
d AS (SELECT *, count(*) AS n FROM rows GROUP BY ALL)
SELECT actualNetworkId, sum(n)::BIGINT AS before, count(*) AS after, (sum(n) - count(*))::BIGINT AS removed
FROM d GROUP BY actualNetworkId
