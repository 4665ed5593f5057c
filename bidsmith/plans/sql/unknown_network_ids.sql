-- Network ids used in the log that the directory lacks, with their winner rows and bid elements.
WITH ids AS (
  SELECT adNetworkId AS networkId, 1 AS w, 0 AS e FROM auction_log WHERE adNetworkId IS NOT NULL
  UNION ALL
  SELECT b.networkId, 0, 1 FROM (SELECT UNNEST(bids) AS b FROM auction_log) WHERE b.networkId IS NOT NULL
)
SELECT networkId, sum(w)::BIGINT AS winner_rows, sum(e)::BIGINT AS bid_elements
FROM ids WHERE networkId NOT IN (SELECT networkId FROM ad_networks)
GROUP BY networkId
