"""Column profiles: summary statistics, quartiles and missing-value counts.

Statistics that fit in one pass (count, mean, deviation, extremes, sketches)
are computed by a single aggregate with map-side combining.  Exact
interpolated quartiles never gather a column in one place: values are first
counted per distinct value, then ranked with distributed prefix sums
(`util.rows_before`), and only the few values at the wanted ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType

from bidsmith.operators.util import rows_before

NUMERIC_TYPES = (IntegerType, LongType, DoubleType, FloatType)
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Int, bigint and floating columns, in order, except `exclude` (booleans are not numeric)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _unpivot(df: DataFrame, cols: Sequence[str], value: str = "value", cast: str = "double") -> DataFrame:
    """(column, value) pairs of the non-NULL values of `cols`."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias(value)) for c in cols])
    return df.select(F.inline(pairs)).where(F.col(value).isNotNull())


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float] = QUARTILES) -> DataFrame:
    """Linearly interpolated quantiles at position q * (n - 1) of each column's sorted non-NULL values.

    Returns one row per (column, q) with `quantile`.  Columns without values give no rows.
    """
    freq = _unpivot(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = rows_before(freq, "column", [F.col("value")], weight="n")
    totals = ranked.groupBy("column").agg(F.sum("n").alias("total"))
    targets = (
        totals.select("column", "total", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
        .withColumn("pos", F.col("q") * (F.col("total") - 1))
        .withColumn("lo", F.floor("pos"))
        .withColumn("hi", F.ceil("pos"))
        .withColumn("frac", F.col("pos") - F.col("lo"))
    )
    ends = targets.select("column", "q", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("k")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("k")),
    )).alias("t")).select("column", "q", "t.end", "t.k")
    # Each target rank falls in exactly one value's [before, before + n) interval.
    r, e = ranked.alias("r"), F.broadcast(ends.alias("e"))
    hit = r.join(
        e,
        (F.col("r.column") == F.col("e.column")) & (F.col("e.k") >= F.col("r.before"))
        & (F.col("e.k") < F.col("r.before") + F.col("r.n")),
    ).select(F.col("e.column").alias("column"), F.col("e.q").alias("q"), F.col("e.end").alias("end"),
             F.col("r.value").alias("value"))
    lo = hit.where(F.col("end") == "lo").select("column", "q", F.col("value").alias("v_lo"))
    hi = hit.where(F.col("end") == "hi").select("column", "q", F.col("value").alias("v_hi"))
    return (
        targets.join(lo, ["column", "q"]).join(hi, ["column", "q"])
        .select("column", "q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))
    )


def _moments(df: DataFrame, cols: Sequence[str], approx_quartiles: bool = False, accuracy: int = 10_000) -> DataFrame:
    aggs: list[Column] = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
        if approx_quartiles:
            aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"{c}__q"))
    wide = df.agg(*aggs)

    def stat_struct(c: str) -> Column:
        fields = [
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        ]
        if approx_quartiles:
            fields += [F.col(f"{c}__q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
        return F.struct(*fields)

    return wide.select(F.inline(F.array(*[stat_struct(c) for c in cols])))


def describe_features(df: DataFrame, exclude: Sequence[str] = ("actualBidPrice",)) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    cols = numeric_columns(df, exclude)
    base = df.select(*cols).persist()
    moments = _moments(base, cols)
    q = exact_quantiles(base, cols).groupBy("column").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    q = q.withColumnRenamed("0.25", "p25").withColumnRenamed("0.5", "p50").withColumnRenamed("0.75", "p75")
    return moments.join(q, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_features_approx(
    df: DataFrame, exclude: Sequence[str] = ("actualBidPrice",), accuracy: int = 10_000
) -> DataFrame:
    """As `describe_features`, with quartiles from mergeable sketches (rank error 1/accuracy), in one pass."""
    cols = numeric_columns(df, exclude)
    return _moments(df, cols, approx_quartiles=True, accuracy=accuracy).select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def null_counts(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """Per column: rows where it is NULL (or NaN for floating columns), and all rows."""
    def missing(f) -> Column:
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if nan_is_null and isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(c)
        return F.count(F.when(cond, F.lit(1)))

    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[missing(f).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").alias("nulls"), F.col("__rows").alias("rows"))
        for i, f in enumerate(df.schema.fields)
    ])))


def null_and_empty_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL rows, empty rows ('' strings or arrays without elements) and all rows."""
    def empty(f) -> Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            return F.count(F.when(c == F.lit(""), F.lit(1)))
        if isinstance(f.dataType, ArrayType):
            return F.count(F.when(F.size(c) == 0, F.lit(1)))
        return F.lit(0).cast("long")

    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(f"`{f.name}`").isNull(), F.lit(1))).alias(f"n{i}") for i, f in enumerate(fields)],
        *[empty(f).alias(f"e{i}") for i, f in enumerate(fields)],
    )
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"),
                 F.col("__rows").alias("rows"))
        for i, f in enumerate(fields)
    ])))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL (and no NaN) in any column of `subset` (all columns by default).

    Each column has a condition of its own, so that Spark can test it as early as the column is known.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    known = F.lit(True)
    for c in subset or df.columns:
        known = known & F.col(f"`{c}`").isNotNull()
        if isinstance(kinds[c], (DoubleType, FloatType)):
            known = known & ~F.isnan(F.col(f"`{c}`"))
    return df.where(known)
