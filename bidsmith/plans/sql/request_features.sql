-- Each ad request as its 36 model features plus the winning bid's raw fields.
SELECT * EXCLUDE (bids) FROM {ad_request_rows} AS r
