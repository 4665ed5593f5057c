-- Ad requests, filled share and mean winning bid per UTC event date.
SELECT DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER) AS day,
  count(*) AS ad_requests,
  count(*) FILTER (WHERE winnerBidderGroup IS NOT NULL) AS filled,
  (count(*) FILTER (WHERE winnerBidderGroup IS NOT NULL))::DOUBLE / count(*) AS fill_rate,
  avg(winBid) FILTER (WHERE winnerBidderGroup IS NOT NULL) AS mean_win_bid
FROM auction_log
WHERE eventType = 'AD_REQUEST' AND sdkEvent = false AND eventTimestamp IS NOT NULL
GROUP BY 1
