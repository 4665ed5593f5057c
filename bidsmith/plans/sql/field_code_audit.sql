-- Raw values of each coded field, their code and how often they occur.
WITH req AS (SELECT * FROM auction_log WHERE eventType = 'AD_REQUEST' AND sdkEvent = false),
pairs AS (
  SELECT 'auctionType' AS field, auctionType AS raw_value,
    CASE auctionType WHEN 'First place price' THEN 0 WHEN 'Second place price' THEN 1 WHEN 'Fixed price' THEN 2 ELSE 3 END AS code
  FROM req
  UNION ALL SELECT 'connectionType', connectionType,
    CASE connectionType WHEN 'UNKNOWN' THEN 0 WHEN 'WIFI' THEN 1 WHEN '3G' THEN 2 ELSE 3 END FROM req
  UNION ALL SELECT 'inventoryType', inventoryType,
    CASE inventoryType WHEN 'Video' THEN 0 WHEN 'Display' THEN 1 WHEN 'VideoAndDisplay' THEN 2 WHEN 'None' THEN 3 ELSE 4 END FROM req
  UNION ALL SELECT 'iabLocationType', iabLocationType,
    CASE iabLocationType WHEN 'GPS/Location Services' THEN 0 WHEN 'IP Address' THEN 1 WHEN 'User provided' THEN 2 ELSE 3 END FROM req
  UNION ALL SELECT 'gender', gender, CASE WHEN gender = 'M' THEN 1 ELSE 0 END FROM req
  UNION ALL SELECT 'deviceOs', deviceOs, CASE WHEN deviceOs = 'Android' THEN 1 ELSE 0 END FROM req
  UNION ALL SELECT 'responseStatus', b.responseStatus,
    CASE b.responseStatus WHEN 'Won' THEN 0 WHEN 'BelowFloorPrice' THEN 1 WHEN 'LostOnPrice' THEN 2
      WHEN 'BlockedOnCampaign' THEN 3 WHEN 'BlockedOnCreative' THEN 4 WHEN 'BlockedCategory' THEN 5
      WHEN 'BlockedOnCreativeAttribute' THEN 6 WHEN 'HTTPError' THEN 7 WHEN 'Timeout' THEN 8
      WHEN 'NoBid' THEN 9 WHEN 'Capped' THEN 10 WHEN 'InvalidResponse' THEN 11 END
  FROM (SELECT UNNEST(bids) AS b FROM req)
)
SELECT field, raw_value, CAST(code AS INTEGER) AS code, count(*) AS rows FROM pairs GROUP BY ALL
