-- Events, impressions, billable events and billable revenue per publisher and landed day.
SELECT publisherId, day, count(*) AS events,
  count(*) FILTER (WHERE eventType = 'IMPRESSION') AS impressions,
  count(*) FILTER (WHERE billable) AS billable_events,
  COALESCE(sum(publisherGross) FILTER (WHERE billable), 0) AS publisher_gross,
  COALESCE(sum(publisherNet) FILTER (WHERE billable), 0) AS publisher_net
FROM auction_log GROUP BY publisherId, day
