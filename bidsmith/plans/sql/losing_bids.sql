-- One bid row per kept element of bids of every ad request.
WITH e AS (
  SELECT r.*, UNNEST(bids) AS b FROM {ad_request_rows} AS r
)
SELECT * EXCLUDE (winnerBidderGroup, adNetworkId, winBid, extractedCampaignId, creativeId, seatId, bids, b),
  COALESCE(NULLIF(b.campaignID, ''), 'None') AS actualCampaignId,
  COALESCE(NULLIF(b.creativeID, ''), 'None') AS actualCreativeId,
  COALESCE(NULLIF(b.seatId, ''), 'None') AS actualSeatId,
  b.networkId AS actualNetworkId,
  b.price AS actualBidPrice,
  CASE b.responseStatus WHEN 'Won' THEN 0 WHEN 'BelowFloorPrice' THEN 1 WHEN 'LostOnPrice' THEN 2
    WHEN 'BlockedOnCampaign' THEN 3 WHEN 'BlockedOnCreative' THEN 4 WHEN 'BlockedCategory' THEN 5
    WHEN 'BlockedOnCreativeAttribute' THEN 6 WHEN 'HTTPError' THEN 7 WHEN 'Timeout' THEN 8
    WHEN 'NoBid' THEN 9 WHEN 'Capped' THEN 10 WHEN 'InvalidResponse' THEN 11 END AS actualResponseStatus
FROM e
WHERE b IS NOT NULL
  AND b.networkId NOT IN (628, 629, 630, 631, 632, 633, 634, 635, 689)
  AND b.responseStatus NOT IN ('BidNetworkOutOptimization', 'DemandQpsThrottling')
