-- Ad requests per ad format and number of bids in the request.
SELECT adFormat, CAST(COALESCE(len(bids), 0) AS INTEGER) AS bids_in_request, count(*) AS requests
FROM auction_log WHERE eventType = 'AD_REQUEST' AND sdkEvent = false
GROUP BY 1, 2
