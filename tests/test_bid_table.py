"""Flattening of hand-built auction events (the events are made up for the test)."""

import pytest

from bidsmith.operators import bids as B
from bidsmith.schema import AUCTION_LOG_COLUMNS, AUCTION_LOG_DDL


def _bid(network, price, status, campaign="c1"):
    return {"advertiserDomain": None, "campaignID": campaign, "creativeID": "cr", "seatId": "s", "networkId": network,
            "price": price, "rank": 1, "networkInstancePlacementId": 5, "responseStatus": status}


A = _bid(601, 1.5, "LostOnPrice")
BB = _bid(602, None, "NoBid")


def _event(device, **changes):
    base = {"eventType": "AD_REQUEST", "sdkEvent": False, "adFormat": 1, "eventTimestamp": 1704067207179,
            "winnerBidderGroup": "RTB", "adNetworkId": 600, "winBid": 2.0, "deviceId": device,
            "extractedCampaignId": "w", "creativeId": "wc", "seatId": "ws", "bids": [A, BB], "sessionId": 1,
            "day": "2024-01-01", "hour": 0}
    base.update(changes)
    return tuple(base.get(c) for c in AUCTION_LOG_COLUMNS)


CASES = [
    ("base", [_event("d1")], 3),
    ("impression", [_event("d2", eventType="IMPRESSION")], 0),
    ("sdk", [_event("d3", sdkEvent=True)], 0),
    ("sdk_null", [_event("d4", sdkEvent=None)], 0),
    ("mediation_winner", [_event("d5", winnerBidderGroup="MEDIATION")], 2),
    ("no_winner", [_event("d6", winnerBidderGroup=None)], 2),
    ("format5", [_event("d7", adFormat=5)], 2),
    ("bids_null", [_event("d8", bids=None)], 1),
    ("bids_empty", [_event("d9", bids=[])], 1),
    ("mediation_networks", [_event("d10", bids=[_bid(628, 1.0, "LostOnPrice"), _bid(689, 1.0, "NoBid")])], 1),
    ("edge_networks", [_event("d11", bids=[_bid(627, 1.0, "LostOnPrice"), _bid(636, 1.0, "NoBid")])], 3),
    ("null_network_status", [_event("d12", bids=[_bid(None, 1.0, "LostOnPrice"), _bid(602, 1.0, None)])], 1),
    ("excluded", [_event("d13", bids=[_bid(601, 1.0, "BidNetworkOutOptimization"),
                                      _bid(602, 1.0, "DemandQpsThrottling")])], 1),
    ("filter_status", [_event("d14", bids=[_bid(601, 1.0, "BidNetworkOutOptimizationFilter"), BB])], 3),
    ("same_bid_twice", [_event("d15", bids=[A, A])], 2),
    ("won_like_winner", [_event("d16", bids=[{**_bid(600, 2.0, "Won", "w"), "creativeID": "wc", "seatId": "ws"}])], 1),
    ("copy_5s", [_event("d17"), _event("d17", eventTimestamp=1704067212179, sessionId=2)], 3),
    ("copy_60s", [_event("d18"), _event("d18", eventTimestamp=1704067267179)], 6),
    ("null_element", [_event("d19", bids=[None, A])], 2),
]


@pytest.mark.parametrize("name,events,rows", CASES, ids=[c[0] for c in CASES])
def test_bid_rows(spark, name, events, rows):
    log = spark.createDataFrame(events, AUCTION_LOG_DDL)
    assert B.bid_table(log).count() == rows


def test_statuses_and_one_scan_equals_union(spark):
    events = [e for _, evs, _ in CASES for e in evs]
    log = spark.createDataFrame(events, AUCTION_LOG_DDL)
    one_scan = B.bid_table(log)
    union = B.all_bids(B.winning_bids(log), B.losing_bids(log))
    assert sorted(map(tuple, one_scan.collect()), key=repr) == sorted(map(tuple, union.collect()), key=repr)
    base = spark.createDataFrame([_event("d1")], AUCTION_LOG_DDL)
    assert sorted(r.actualResponseStatus for r in B.bid_table(base).collect()) == [0, 2, 9]
    f14 = spark.createDataFrame([CASES[13][1][0]], AUCTION_LOG_DDL)
    assert None in [r.actualResponseStatus for r in B.bid_table(f14).collect()]
