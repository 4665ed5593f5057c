"""Scaling of numeric model inputs with statistics of the training rows.

The statistics are a handful of numbers per column, computed by one aggregate
over the training rows and applied to every row as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric inputs of the bid model scaled before training.
SCALED_COLUMNS = ("clearPrice", "floorPrice", "actualResponseStatus")


def fit_scaler(train: DataFrame, cols: Sequence[str] = SCALED_COLUMNS) -> dict[str, dict[str, float | None]]:
    """Mean, sample deviation, min and max of the non-NULL values of each column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = train.agg(*aggs).first()
    return {c: {k: row[f"{c}__{k}"] for k in ("mean", "std", "min", "max")} for c in cols}


def scaled(c: str, stats: dict[str, float | None], method: str = "zscore") -> Column:
    """The scaled value of column `c`; NULL stays NULL and a zero spread gives 0."""
    x = F.col(c).cast("double")
    if method == "zscore":
        mean, std = stats["mean"], stats["std"]
        if mean is None or not std:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)
    if method == "minmax":
        lo, hi = stats["min"], stats["max"]
        if lo is None or hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)
    raise ValueError(f"unknown scaling method {method!r}")


def apply_scaler(df: DataFrame, stats: dict[str, dict[str, float | None]], method: str = "zscore") -> DataFrame:
    """Replace each fitted column by its scaled value (as double)."""
    return df.withColumns({c: scaled(c, s, method) for c, s in stats.items()})
