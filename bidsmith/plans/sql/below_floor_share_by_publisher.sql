-- Losing bids, below-floor rejections and their share per publisher.
SELECT publisherId, count(*) AS losing,
  count(*) FILTER (WHERE actualResponseStatus = 1) AS below_floor,
  (count(*) FILTER (WHERE actualResponseStatus = 1))::DOUBLE / count(*) AS share
FROM {losing_bids} AS l GROUP BY publisherId
