"""Daily models, drift, savings and sampled traffic, on rows made up for these tests and on the given log."""

import math
from statistics import median

import pytest
from compare import tables_dir
from pyspark.sql import functions as F

from bidsmith.operators import drift, sampling
from bidsmith.operators import encoding as E
from bidsmith.plans import daily_jobs, feature_queries
from bidsmith.plans import tables as T

REQUEST = "eventType string, sdkEvent boolean, winnerBidderGroup string, adFormat bigint"


def test_backtest_models_know_nothing_of_their_day(spark):
    log = T.bid_input(spark, tables_dir())
    day = "2026-11-06"
    log = log.where(F.col("day").between("2026-11-03", day))
    changed = log.withColumn("floorPrice", F.when(F.col("day") == day, F.lit(77.0)).otherwise(F.col("floorPrice")))
    first, second = (daily_jobs.fit_request_models(x, [day], epochs=2)[0].params.orderBy("part", "key").collect() for x in (log, changed))
    assert first == second and len(first) > 100
    found = {r.day: r for r in daily_jobs.backtest(log, epochs=2).collect()}
    # The first day has no days before it; the second may lack complete rows to train on.
    assert {"2026-11-05", day} <= set(found) <= {"2026-11-04", "2026-11-05", day}
    assert all(math.isfinite(r.mse) and r.mse >= r.mae ** 2 for r in found.values())


def test_savings(spark):
    rows = [(0.05, 0, 1.0), (0.5, 0, None), (0.7, 3, 9.0), (3.0, 0, 2.0), (1.0, None, None)]
    calls = spark.createDataFrame(rows, "prediction double, actualResponseStatus int, actualBidPrice double")
    found = {r.min_price: tuple(r)[1:] for r in daily_jobs.savings(calls, [1.0, 0.01, 0.5]).collect()}
    assert found == {0.01: (5, 3, 3.0, 0, 0, 0.0), 0.5: (5, 3, 3.0, 1, 1, 1.0), 1.0: (5, 3, 3.0, 3, 2, 1.0)}


def test_feature_drift_with_a_missing_day(spark):
    rows = [("2026-01-01", "a"), ("2026-01-01", "b"), ("2026-01-03", "a"), ("2026-01-03", "c"), ("2026-01-03", None), ("2026-01-03", "a"), ("2026-01-09", "a")]
    found = drift.feature_drift(spark.createDataFrame(rows, "day string, v string"), [("v", "v")], days=3).collect()
    # Shares: a 2/4 against 1/2, b 0 against 1/2, c and NULL 1/4 against 0.
    assert [tuple(r) for r in found] == [("v", "2026-01-03", 4, 2, 0.5, 2)]


def test_network_price_drift(spark):
    day = 86_400_000
    wins = [(1, 0, 4.0), (1, 0, 1.0), (1, 0, 1.0), (1, 0, 3.0), (1, 1, 5.0), (1, 3, 6.0), (None, 0, 2.0), (None, 1, 9.0), (1, 0, None), (1, 0, float("nan"))]
    log = spark.createDataFrame([("AD_REQUEST", False, "RTB", 1, n, d * day, p) for n, d, p in wins], f"{REQUEST}, adNetworkId bigint, eventTimestamp bigint, winBid double")
    found = {(r.adNetworkId, r.day.day): (r.wins, r.median_price, r.change) for r in drift.network_price_drift(log).collect()}
    assert found == {(1, 1): (4, median([4, 1, 1, 3]), None), (1, 2): (1, 5.0, 3.0), (1, 4): (1, 6.0, None), (None, 1): (1, 2.0, None), (None, 2): (1, 9.0, 7.0)}


def test_floor_price_effect(spark):
    rows = [(1, 0.49, 1.0, "RTB"), (1, 0.5, 2.0, None), (1, 0.7, float("nan"), "PMN"), (None, None, 3.0, "RTB"), (None, float("nan"), 5.0, "RTB"), (1, -0.1, None, None)]
    log = spark.createDataFrame([("AD_REQUEST", False, w, 1, p, f, c) for p, f, c, w in rows], f"{REQUEST}, publisherId bigint, floorPrice double, clearPrice double")
    found = {(r.publisherId, r.floor_from): tuple(r)[2:] for r in drift.floor_price_effect(log).collect()}
    assert found == {(1, 0.0): (1, 1, 1.0, 1.0), (1, 0.5): (2, 1, 0.5, None), (None, None): (2, 2, 1.0, 4.0), (1, -0.5): (1, 0, 0.0, None)}


def test_sampled_totals(spark):
    log = T.auction_log(spark, tables_dir(), ["sessionId", "day"]).repartition(4).checkpoint()
    total, inside = log.count(), 0
    for seed in range(12):
        r = sampling.estimate_totals(sampling.sample_traffic(log, 0.3, seed), 0.3, {"rows": F.lit(1)}).first()
        inside += r.low <= total <= r.high
    assert inside >= 9
    whole = feature_queries.sample_traffic(spark, tables_dir(), share=1.0).collect()
    assert len(whole) == 4 and all(r.low == r.estimate == r.high == r.sampled for r in whole)


@pytest.mark.parametrize("common", [1, 3])
def test_rare_values_are_found_by_shuffling(spark, common):
    df = spark.createDataFrame([(f"v{i % 9 if i < 40 else i % 4}",) for i in range(80)] + [(None,), ("",)], "s string")
    enc = E.CategoryEncoder.fit(df, [("s", "s")])
    places = {r.value: r["index"] for r in enc.vocab.collect()}
    found = E.index_columns(df, enc.vocab, enc.sizes, [("s", "s")], common=common).collect()
    assert len(found) == 82 and all(r.s__idx == places.get(r.s, 10) for r in found)
