"""Message validation and idempotent landing (messages made up for the test)."""

import datetime as dt
import tempfile

from bidsmith.schema import MESSAGES_DDL
from bidsmith.streaming import landing as L

T0 = dt.datetime(2026, 11, 2, 5, 30, tzinfo=dt.timezone.utc)


def _messages(spark):
    values = [
        b'{"eventTimestamp": 1793500000000, "eventType": "AD_REQUEST", "city": "K\\u00f6ln", "adFormat": 1}',
        None,
        b'{"eventTimestamp": 1793500000000, "city": "x"',
        b"not json",
        b'{"eventType": "AD_REQUEST"}',
        b'{"eventTimestamp": 1793500000000, "adFormat": "1"}',
        b'{"eventTimestamp": 1793500000000, "city": 7}',
        b'{"eventTimestamp": 1793500000000, "storeCategories": ["a", 3]}',
        b'{"eventTimestamp": 1793500000000, "eventType": "AD_REQUEST", "city": "K\\u00f6ln", "adFormat": 1}',
    ]
    rows = [(None, v, "auction-events", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES_DDL)


def test_reasons(spark):
    got = [r.reason for r in L.parse_messages(_messages(spark)).orderBy("offset").collect()]
    assert got == ["ok", "null_value", "not_json", "not_json", "missing_event_time", "wrong_type", "wrong_type",
                   "wrong_type", "ok"]


def test_json_types(spark):
    head = '{"eventTimestamp": 1793500000000, '
    many = ", ".join(['"IAB1"'] * 8000)
    # Values made up for the test, some of them broken on purpose.
    cases = {
        head + '"a": 1} {"b": 2}': "not_json",
        head + '"a": 1} xyz': "not_json",
        head + '"a": 1}, {"b": 2}': "not_json",
        head + '"a": 1}] x {}': "not_json",
        "{'eventTimestamp': 1793500000000}": "not_json",
        "[" + head + '"a": 1}]': "not_json",
        "": "not_json",
        '{"eventTimestamp": null}': "missing_event_time",
        head + '"winBid": "NaN"}': "wrong_type",
        head + '"c\\u0069ty": 5}': "wrong_type",
        head + '"sdkEvent": "true"}': "wrong_type",
        head + '"bids": {"price": 1}}': "wrong_type",
        head + '"bids": [{"price": 1.5, "seatId": 5}]}': "wrong_type",
        head + '"bids": [{"price": 1.5, "seatId": "5"}, {"rank": null}, null]}': "ok",
        head + '"seatId": 5, "other": {"city": 5}, "city": null, "winBid": 2}': "ok",
        head + f'"storeCategories": [{many}]}}': "ok",
        head + f'"storeCategories": [{many}, 5]}}': "wrong_type",
        " \n" + head + '"city": "{\\"city\\": 5}"} \n': "ok",
    }
    rows = [(None, text.encode(), "auction-events", 0, i, T0, 0) for i, text in enumerate(cases)]
    rows.append((None, head.encode() + b'"city": "\xff"}', "auction-events", 0, len(rows), T0, 0))
    found = L.parse_messages(spark.createDataFrame(rows, MESSAGES_DDL)).orderBy("offset").collect()
    assert [r.reason for r in found] == [*cases.values(), "not_json"]


def test_landing_twice_lands_once(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    msgs = _messages(spark)
    L.land_batch(spark, msgs, f"{folder}/landed", f"{folder}/q")
    L.land_batch(spark, msgs, f"{folder}/landed", f"{folder}/q")
    L.replay_range(spark, msgs, 0, 0, 3, f"{folder}/landed", f"{folder}/q")
    landed = L.read_landed(spark, f"{folder}/landed").collect()
    assert sorted(r.offset for r in landed) == [0, 8]
    assert {(r.day, r.hour) for r in landed} == {("2026-11-02", 5)}
    assert landed[0].city == "Köln"
    assert spark.read.schema(L.QUARANTINE_DDL).parquet(f"{folder}/q").count() == 7


def test_daily_yield_counts_late_copies_once(spark):
    """Three micro-batches: a copy seven hours late does not count again, a new record behind it does."""
    from bidsmith.streaming import metrics as M

    folder = tempfile.mkdtemp(prefix="yield-")
    # Messages made up for the test.
    first, second, late = (
        b'{"eventTimestamp": %d, "eventType": "AD_REQUEST", "sdkEvent": false, "winnerBidderGroup": "a", "winBid": %d}' % (t, bid)
        for t, bid in ((1793500000000, 1), (1793500000001, 2), (1793500000002, 6))
    )
    batches = [[(first, 0), (first, 0)], [(second, 8)], [(first, 7), (late, 0)]]

    def write(df, epoch):
        df.write.mode("overwrite").parquet(f"{folder}/result")

    for i, batch in enumerate(batches):
        rows = [(None, v, "auction-events", 0, 10 * i + k, T0 + dt.timedelta(hours=h), 0) for k, (v, h) in enumerate(batch)]
        spark.createDataFrame(rows, MESSAGES_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        stream = spark.readStream.schema(MESSAGES_DDL).parquet(f"{folder}/topic")
        agg = M.daily_yield_stream(L.parse_messages(stream).where("reason = 'ok'"))
        (agg.writeStream.outputMode("complete").option("checkpointLocation", f"{folder}/progress")
         .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())
    found = M.finish_daily_yield(spark.read.parquet(f"{folder}/result")).collect()
    assert [(r.ad_requests, r.filled, r.mean_win_bid) for r in found] == [(3, 3, 3.0)]
