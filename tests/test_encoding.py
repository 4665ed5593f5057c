"""Vocabularies and one-hot vectors against a brute-force count (rows made up for the test)."""

from collections import Counter

from pyspark.sql import functions as F

from bidsmith.operators import encoding as E
from bidsmith.operators.profile import exact_quantiles


def test_vocabulary_order_and_vectors(spark):
    rows = [("b", 10), ("a", 9), ("c", 2), ("c", 2), (None, None), ("c", 10)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    cols = [("s", "s"), ("n", "n")]
    enc = E.CategoryEncoder.fit(df, cols)
    vocab = {(r["column"], r["value"]): r["index"] for r in enc.vocab.collect()}
    assert vocab[("s", "c")] == 0 and vocab[("s", "a")] == 1 and vocab[("s", "b")] == 2
    assert vocab[("n", "10")] == 0 and vocab[("n", "2")] == 1 and vocab[("n", "9")] == 2
    out = enc.transform(df, keep=["s"]).collect()
    for r in out:
        for p in ("s", "n"):
            v = r[f"{p}_oneHotEncoded"]
            assert v.size == 4 and list(v.toArray()).count(1.0) == 1
    null_row = [r for r in out if r.s is None][0]
    assert null_row["s_oneHotEncoded"].indices.tolist() == [3]


def test_vocabulary_matches_brute_force(spark):
    values = [f"v{i % 7}" for i in range(50)] + [f"w{i % 13}" for i in range(31)] + ["", " x", "x"]
    df = spark.createDataFrame([(v,) for v in values], "dealId string")
    vocab = E.category_vocabulary(df, [("dealId", "dealId")]).collect()
    counts = Counter(v for v in values if v != "")
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    got = sorted(vocab, key=lambda r: r["index"])
    assert [(r["value"], r["frequency"]) for r in got] == expected
    assert [r["index"] for r in got] == list(range(len(expected)))


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    q = {r.q: r.quantile for r in exact_quantiles(df, ["x"]).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_unseen_values(spark):
    rows = [("train", "a"), ("train", "b"), ("test", "a"), ("test", "z"), ("test", None)]
    df = spark.createDataFrame(rows, "split string, v string")
    r = E.unseen_values(df, [("v", "v")]).first()
    assert (r.test_rows, r.unseen_rows, r.null_rows) == (3, 1, 1)
