"""Joins that survive hot keys, and connected components by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsmith.session import shared_dir

SALTS = 16


def salted_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join `rows` to `table`, which has one narrow row per key.

    `table` is repeated `salts` times, and the rows of a key are dealt over the
    repeats, so a key that holds a third of all rows spreads over many tasks.  Spark's
    size estimate misses the repeats, so the join is kept from broadcasting them.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c != key] or [F.lit(0)]
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(salts)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies.hint("merge"), [key, "_salt"], how).drop("_salt")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it can reach, for every node in `links` (`a`, `b`, both long).

    Each round hooks all neighbours of a node to its smallest neighbour, first the
    larger ones, then the smaller ones, until every component is a star.  Rounds
    grow with the logarithm of the longest path; each is written to the shared
    checkpoint folder, and only a count and a checksum reach the driver.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        stars = stars.checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        seen = state
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = salted_join(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = salted_join(larger, smallest, "a").where("b <> root").select(F.col("b").alias("a"), "root")
        stars = smaller.union(smallest).toDF("a", "b").distinct()
