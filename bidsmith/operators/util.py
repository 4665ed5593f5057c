"""Building blocks shared by the operators: checked broadcasts and distributed ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows, else `df` for a shuffle join.

    The count is an action on the (expected small) side only; a side that turns
    out large is joined by shuffling instead of being shipped to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rows_before(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `before`: the total `weight` (1 per row by default) of rows that precede
    each row within its `group` under `order`.

    `df` must hold one row per distinct (group, order) key, as the output of a
    `groupBy` does, so no single key can overload a task.  The rows are range
    partitioned on (group, order); each partition's totals per group form a table
    of at most partitions x groups rows, whose running sums give every partition
    its starting offset.  The partitioned rows are checkpointed first so both
    passes see the same partitioning even if a task is retried.
    """
    spark = df.sparkSession
    from bidsmith.session import shared_dir

    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if weight else F.lit(1)
    ranged = (
        df.repartitionByRange(n_parts, F.col(group), *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_w", w.cast("long"))
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid", group).agg(F.sum("_w").alias("_t"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_t").over(
                Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", group, "_offset")
    within = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    return (
        local.join(F.broadcast(offsets), ["_pid", group])
        .withColumn("before", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_w", "_offset", "_local")
    )
