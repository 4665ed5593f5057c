"""Tables that grow on their way to a join must not be sent whole to every task."""

from pyspark.sql import functions as F

from bidsmith.llm.components import salted_join
from bidsmith.llm.simhash import near_links


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_fingerprints_are_not_broadcast(spark):
    links = near_links(spark.range(4).toDF("fingerprint"))
    assert "Broadcast" not in plan(links)
    assert sorted(tuple(r) for r in links.collect()) == [(a, b) for a in range(4) for b in range(a + 1, 4)]


def test_repeats_of_a_table_are_not_broadcast(spark):
    rows = spark.range(3).select("id", (F.col("id") % 2).alias("key"))
    joined = salted_join(rows, spark.range(1).select(F.col("id").alias("key"), F.lit("a").alias("name")), "key", "left")
    assert "Broadcast" not in plan(joined)
    assert sorted(tuple(r) for r in joined.select("id", "name").collect()) == [(0, "a"), (1, None), (2, "a")]
