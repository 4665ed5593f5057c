"""Splits, shuffles and samples of the bid table.

The random split goes by a seeded hash of the whole row.  The hash split depends only on a row's device and
minute, so it is the same under any partitioning and keeps the bids of one
auction together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns whose hash decides the side of a row in the reproducible split.
HASH_SPLIT_COLUMNS = ("actualDeviceId", "month", "dayOfMonth", "hour", "minute")


def hash_bucket(cols: Sequence[str], buckets: int = 100, salt: str = "") -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of the MD5 of the columns joined by '|'.

    Integers are written in decimal and NULL as empty text; a non-empty `salt` is
    appended so that independent decisions (split, exploration) use unrelated buckets.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    text = F.concat_ws("|", *parts)
    if salt:
        text = F.concat(text, F.lit(f"|{salt}"))
    first8 = F.substring(F.md5(text), 1, 8)
    return (F.conv(first8, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def hash_split(df: DataFrame, cols: Sequence[str] = HASH_SPLIT_COLUMNS, train_buckets: int = 70) -> DataFrame:
    """Add `bucket` (0-99) and `split`: 'train' below `train_buckets`, else 'test'."""
    return df.withColumn("bucket", hash_bucket(cols)).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = 18) -> DataFrame:
    """Add `split`: 'train' for a `train_share` of the rows, else 'test', by a seeded hash of the whole row.

    A row falls on the same side in every job and on every cluster; rows of the bid table are
    distinct, so each falls on its own.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]), F.lit(1_000_000))
    return df.withColumn("split", F.when(drawn < int(train_share * 1_000_000), F.lit("train")).otherwise(F.lit("test")))


def shuffle_rows(df: DataFrame, seed: int | None = None) -> DataFrame:
    """Rows in a random global order (range-partitioned sort on a random key)."""
    key = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("_order", key).orderBy("_order").drop("_order")


def validation_split(train: DataFrame, fraction: float = 0.2, salt: str = "validation",
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Add `is_validation`: a `fraction` of training rows held back for validation.

    With `cols`, rows are chosen by a salted hash of those columns (reproducible);
    otherwise at random.
    """
    if cols:
        flag = hash_bucket(cols, 10_000, salt) < F.lit(int(fraction * 10_000))
    else:
        flag = F.rand(7) < F.lit(fraction)
    return train.withColumn("is_validation", flag)


def sample_traffic(log: DataFrame, share: float, seed: int = 5) -> DataFrame:
    """Log rows of a `share` of the sessions, each drawn whole or not at all; rows without a session are drawn one by one."""
    drawn = hash_bucket(["sessionId"], 1_000_000, f"sample {seed}") < int(round(share * 1_000_000))
    return log.where(F.when(F.col("sessionId").isNull(), F.rand(seed) < share).otherwise(drawn))


def estimate_totals(sample: DataFrame, share: float, measures: Mapping[str, Column]) -> DataFrame:
    """Totals of the whole log estimated from `sample_traffic` rows, with 95% confidence intervals.

    `measures` are amounts per row.  Sessions are drawn independently, so the estimate's
    variance follows from the squares of their sums.
    """
    alone = F.when(F.col("sessionId").isNull(), F.monotonically_increasing_id())
    sessions = sample.select("sessionId", alone.alias("alone"), *[m.alias(n) for n, m in measures.items()])
    sessions = sessions.groupBy("sessionId", "alone").agg(*[F.sum(n).alias(n) for n in measures])
    sums = sessions.agg(*[F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("sampled"),
                                   F.coalesce(F.sum(F.col(n).cast("double") ** 2), F.lit(0.0)).alias("squares")).alias(n) for n in measures])
    rows = sums.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("measure"), F.col(n)["sampled"].alias("sampled"), F.col(n)["squares"].alias("squares")) for n in measures])))
    estimate, margin = F.col("sampled") / share, 1.96 * F.sqrt(F.col("squares") * (1 - share)) / share
    return rows.select("measure", "sampled", estimate.alias("estimate"), (estimate - margin).alias("low"), (estimate + margin).alias("high"))
