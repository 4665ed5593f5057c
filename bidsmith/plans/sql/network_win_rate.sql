-- Bids, wins, win rate and mean won and lost price per network, with directory name.
SELECT t.actualNetworkId, count(*) AS bids,
  count(*) FILTER (WHERE actualResponseStatus = 0) AS wins,
  (count(*) FILTER (WHERE actualResponseStatus = 0))::DOUBLE / count(*) AS win_rate,
  avg(actualBidPrice) FILTER (WHERE actualResponseStatus = 0) AS mean_won_price,
  avg(actualBidPrice) FILTER (WHERE actualResponseStatus IS DISTINCT FROM 0) AS mean_lost_price,
  any_value(n.networkName) AS networkName, any_value(n.isMediation) AS isMediation
FROM {build_bid_table} AS t LEFT JOIN ad_networks AS n ON n.networkId = t.actualNetworkId
GROUP BY t.actualNetworkId
