-- Winners, mean winning bid, mean clearing price and mean clear/bid ratio per auction type.
SELECT auctionTypeInt, count(*) AS winners, avg(actualBidPrice) AS mean_win_price,
  avg(clearPrice) AS mean_clear_price,
  avg(CASE WHEN actualBidPrice > 0 AND clearPrice IS NOT NULL THEN clearPrice / actualBidPrice END) AS mean_clear_ratio
FROM {winning_bids} AS w GROUP BY auctionTypeInt
