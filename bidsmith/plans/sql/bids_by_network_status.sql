-- Bid count and mean price per network and response status.
SELECT actualNetworkId, actualResponseStatus, count(*) AS bids, avg(actualBidPrice) AS mean_price
FROM {build_bid_table} AS t
GROUP BY actualNetworkId, actualResponseStatus
