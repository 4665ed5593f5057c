-- One row per element of bids of each ad request; a NULL or empty array gives one row of NULLs.
WITH req AS (
  SELECT sessionId, eventTimestamp, publisherId, bids FROM auction_log
  WHERE eventType = 'AD_REQUEST' AND sdkEvent = false
), e AS (
  SELECT sessionId, eventTimestamp, publisherId, CAST(g.i - 1 AS INTEGER) AS bid_position, bids[g.i] AS b
  FROM req, LATERAL (SELECT UNNEST(range(1, len(bids) + 1)) AS i) AS g
  WHERE bids IS NOT NULL AND len(bids) > 0
  UNION ALL
  SELECT sessionId, eventTimestamp, publisherId, NULL, NULL FROM req WHERE bids IS NULL OR len(bids) = 0
)
SELECT sessionId, eventTimestamp, publisherId, bid_position, b.networkId AS networkId, b.price AS price,
  b.responseStatus AS responseStatus, b.campaignID AS campaignID, b.creativeID AS creativeID, b.seatId AS seatId,
  b.rank AS rank, b.networkInstancePlacementId AS networkInstancePlacementId, b.advertiserDomain AS advertiserDomain
FROM e
