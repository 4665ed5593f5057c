-- Winning bids and mean winning price per day of week (1 = Sunday) and hour.
SELECT dayofweek, hour, count(*) AS wins, avg(actualBidPrice) AS mean_price
FROM {build_bid_table} AS t WHERE actualResponseStatus = 0
GROUP BY dayofweek, hour
