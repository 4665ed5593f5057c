"""Bids are merged, learnt from and scored with little shuffling; the rows are made up for these tests."""

from pathlib import Path
from bidsmith.operators import bids as B
from bidsmith.operators import encoding as E
from bidsmith.operators.profile import drop_incomplete
from bidsmith.schema import BID_TABLE_BID_DDL, BID_TABLE_INPUT_COLUMNS, log_read_schema


def log(spark):
    """Four requests with two bids each; the last two are equal, but for the sign of a zero price."""
    schema = log_read_schema(BID_TABLE_INPUT_COLUMNS, BID_TABLE_BID_DDL)
    bid = {"networkId": 7, "price": 1.0, "responseStatus": "NoBid"}
    rows = [{"eventType": "AD_REQUEST", "sdkEvent": False, "publisherId": p, "clearPrice": c, "day": "2026-11-01", "hour": 1,
             "bids": [bid, bid | {"price": 2.0}]} for p, c in ((1, 0.5), (2, None), (3, 0.0), (3, -0.0))]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_requests_travel_once_to_merge_their_bids(spark):
    bids = B.bid_table(log(spark))
    steps = plan(bids)
    assert steps.count("Exchange") == 1 and steps.index("Generate") < steps.index("Exchange")
    assert sorted((r.publisherId, r.actualBidPrice) for r in bids.collect()) == [(p, x) for p in (1, 2, 3) for x in (1.0, 2.0)]


def test_incomplete_requests_are_dropped_before_the_shuffle(spark):
    needed = drop_incomplete(B.bid_table(log(spark)), ["publisherId", "clearPrice"])
    steps = plan(needed)
    assert "isnotnull(clearPrice" in steps[steps.index("Exchange"):]
    assert {r.publisherId for r in needed.collect()} == {1, 3}


def test_a_large_log_is_merged_in_more_tasks(spark):
    large, small = (B.bid_table(log(spark), log_rows=n) for n in (1_000_000, 4))
    assert plan(large).count("Exchange") == 1 and large.rdd.getNumPartitions() == 20
    assert small.rdd.getNumPartitions() <= 8 and large.count() == small.count() == 6


def test_rare_values_of_all_columns_share_one_shuffle_of_the_rows(spark):
    columns = [(c, c) for c in "abc"]
    df = spark.range(400).selectExpr("id", "concat('x', id % 90) a", "concat('y', id % 80) b", "if(id = 7, null, id % 70) c")
    enc = E.CategoryEncoder.fit(df, columns)
    places = {(r.column, r.value): r["index"] for r in enc.vocab.collect()}
    found = E.index_columns(df, enc.vocab, enc.sizes, columns, common=5, keep=["id"])
    assert plan(found).count("FlatMapCoGroupsInArrow") == 1 and found.columns == ["id", "a__idx", "b__idx", "c__idx"]
    expected = {i: (places["a", f"x{i % 90}"], places["b", f"y{i % 80}"], 70 if i == 7 else places["c", str(i % 70)]) for i in range(400)}
    assert {r.id: tuple(r)[1:] for r in found.collect()} == expected
