-- The bid table: distinct winning and losing bid rows over all 42 columns.
SELECT * FROM {winning_bids} AS w
UNION
SELECT * FROM {losing_bids} AS l
