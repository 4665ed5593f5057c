-- One bid row per filled RTB, Non-RTB or PMN ad request of format 1, 2 or 4.
SELECT * EXCLUDE (winnerBidderGroup, adNetworkId, winBid, extractedCampaignId, creativeId, seatId, bids),
  COALESCE(NULLIF(extractedCampaignId, ''), 'None') AS actualCampaignId,
  COALESCE(NULLIF(creativeId, ''), 'None') AS actualCreativeId,
  COALESCE(NULLIF(seatId, ''), 'None') AS actualSeatId,
  adNetworkId AS actualNetworkId,
  winBid AS actualBidPrice,
  0 AS actualResponseStatus
FROM {ad_request_rows} AS r
WHERE winnerBidderGroup IN ('RTB', 'Non-RTB', 'PMN') AND adFormat IN (1, 2, 4)
