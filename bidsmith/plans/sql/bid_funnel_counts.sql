-- Rows surviving each stage of the bid-table build.
SELECT 'log_rows' AS stage, count(*) AS rows FROM auction_log
UNION ALL SELECT 'ad_requests', count(*) FROM {request_features} AS r
UNION ALL SELECT 'ad_requests_without_bids', count(*) FROM {ad_request_rows} AS r WHERE bids IS NULL OR len(bids) = 0
UNION ALL SELECT 'winning_bids', count(*) FROM {winning_bids} AS w
UNION ALL SELECT 'bid_elements', count(*) FROM {bid_elements} AS e
UNION ALL SELECT 'losing_bids', count(*) FROM {losing_bids} AS l
UNION ALL SELECT 'losing_null_status', count(*) FROM {losing_bids} AS l WHERE actualResponseStatus IS NULL
UNION ALL SELECT 'bid_rows', count(*) FROM {build_bid_table} AS t
