-- Each ad request (eventType exactly 'AD_REQUEST', sdkEvent false) as its 36 model
-- features, the winning bid's raw fields and the bids array; repeated log rows are kept.
SELECT
  GDPRConsent,
  CASE WHEN regexp_full_match(trim(age), '([+-]?[0-9]+)([.][0-9]*)?')
       THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS ageInt,
  adFormat,
  dnt AS dontTrack,
  CASE auctionType WHEN 'First place price' THEN 0 WHEN 'Second place price' THEN 1
       WHEN 'Fixed price' THEN 2 ELSE 3 END AS auctionTypeInt,
  CASE connectionType WHEN 'UNKNOWN' THEN 0 WHEN 'WIFI' THEN 1 WHEN '3G' THEN 2 ELSE 3 END AS connectionTypeInt,
  COALESCE(gender = 'M', false) AS genderBool,
  CASE inventoryType WHEN 'Video' THEN 0 WHEN 'Display' THEN 1 WHEN 'VideoAndDisplay' THEN 2
       WHEN 'None' THEN 3 ELSE 4 END AS inventoryTypeInt,
  COALESCE(NULLIF(city, ''), 'None') AS actualCity,
  COALESCE(NULLIF(countryCode, ''), 'None') AS actualCountryCode,
  clearPrice,
  floorPrice,
  COALESCE(NULLIF(bundleId, ''), 'None') AS actualBundleId,
  contentId,
  dealId,
  COALESCE(NULLIF(deviceIDType, ''), 'None') AS actualDeviceIDType,
  COALESCE(NULLIF(deviceId, ''), 'None') AS actualDeviceId,
  CASE WHEN deviceOs = 'Android' THEN 1 ELSE 0 END AS deviceOsInt,
  COALESCE(NULLIF(deviceOsVersion, ''), 'None') AS actualDeviceOsVersion,
  COALESCE(NULLIF(size, ''), 'None') AS actualSize,
  COALESCE(NULLIF(storeCategories[1], ''), 'None') AS storeCategory,
  COALESCE(NULLIF(version, ''), 'None') AS sdkVersion,
  CAST(month(DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER)) AS INTEGER) AS month,
  CAST(day(DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER)) AS INTEGER) AS dayOfMonth,
  CAST(floor(eventTimestamp / 3600000) % 24 AS INTEGER) AS hour,
  CAST(floor(eventTimestamp / 60000) % 60 AS INTEGER) AS minute,
  CAST(dayofweek(DATE '1970-01-01' + CAST(floor(eventTimestamp / 86400000) AS INTEGER)) + 1 AS INTEGER) AS dayofweek,
  CASE iabLocationType WHEN 'GPS/Location Services' THEN 0 WHEN 'IP Address' THEN 1
       WHEN 'User provided' THEN 2 ELSE 3 END AS locationTypeInt,
  COALESCE(NULLIF(language, ''), 'None') AS actualLanguage,
  COALESCE(NULLIF(latitude, ''), 'None') AS actualLatitude,
  COALESCE(NULLIF(longitude, ''), 'None') AS actualLongitude,
  COALESCE(NULLIF(osAndVersion, ''), 'None') AS actualOsAndVersion,
  publisherId,
  COALESCE(NULLIF(region, ''), 'None') AS actualRegion,
  COALESCE(NULLIF(carrier, ''), 'None') AS actualCarrier,
  networkInstancePlacementId AS placmentId,
  winnerBidderGroup, adNetworkId, winBid, extractedCampaignId, creativeId, seatId, bids
FROM auction_log
WHERE eventType = 'AD_REQUEST' AND sdkEvent = false
