"""Profiling, splitting, encoding and export jobs over the bid table.

Each function takes a SparkSession and a tables folder and returns a DataFrame.
Jobs that write files put them under the session's shared folder
(`spark.checkpoint.dir`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.operators import bids as B
from bidsmith.operators import drift as D
from bidsmith.operators import encoding as E
from bidsmith.operators import profile as P
from bidsmith.operators import sampling as S
from bidsmith.operators import scaling as SC
from bidsmith.operators.reports import bids_in_request
from bidsmith.plans import tables as T
from bidsmith.schema import BID_TABLE_COLUMNS, BID_TABLE_DDL, REQUEST_FEATURE_COLUMNS
from bidsmith.session import job_dir, stored
from bidsmith.sources import files

# Columns kept as features by `tag_labels`: known before the auction.
PRE_AUCTION_FEATURES = [c for c in REQUEST_FEATURE_COLUMNS if c != "clearPrice"] + ["actualNetworkId"]


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact interpolated quartiles of each numeric feature."""
    return P.describe_features(T.bid_table(spark, root))


def describe_features_approx(spark: SparkSession, root: str) -> DataFrame:
    """As describe_features, with sketch-based quartiles computed in the same single pass."""
    return P.describe_features_approx(T.bid_table(spark, root))


def bid_table_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL (or NaN) count of every bid-table column."""
    return P.null_counts(T.bid_table(spark, root))


def auction_log_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL and empty counts of every raw log column."""
    return P.null_and_empty_counts(T.auction_log(spark, root))


def drop_incomplete_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bid rows without any missing value."""
    return P.drop_incomplete(T.bid_table(spark, root))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Bid rows, each assigned at random (seed 18) to 'train' (70%) or 'test'."""
    return S.random_split(T.bid_table(spark, root), 0.7, 18)


def hash_split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Bid rows split reproducibly by a hash of device and minute."""
    return S.hash_split(T.bid_table(spark, root))


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    """The randomly split bid rows in a random global order, as they are written."""
    return S.shuffle_rows(S.random_split(T.bid_table(spark, root), 0.7, 18), seed=18)


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every value of each encoded column with its frequency and one-hot position."""
    return E.category_vocabulary(T.bid_table(spark, root))


def capped_category_vocabulary(spark: SparkSession, root: str, max_categories: int = 1000) -> DataFrame:
    """The vocabulary limited to each column's `max_categories` most frequent values."""
    return E.category_vocabulary(T.bid_table(spark, root), max_categories=max_categories)


def vocabulary_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and one-hot width of each encoded column."""
    return E.distinct_value_counts(T.bid_table(spark, root))


def vocabulary_sizes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of each encoded column, in one pass."""
    return E.approx_distinct_value_counts(T.bid_table(spark, root))


def encode_bids(spark: SparkSession, root: str) -> DataFrame:
    """The bid table with its 35 categorical columns one-hot encoded; the vocabularies are stored for later use."""
    bids = stored(T.bid_table(spark, root), "bids")
    encoder = E.CategoryEncoder.fit(bids)
    encoder.save(job_dir(spark, "encode_bids", tables=root))
    return encoder.transform(bids)


def encode_with_train_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Both sides of the hash split encoded with vocabularies of training rows only."""
    rows = stored(S.hash_split(T.bid_table(spark, root)), "split_bids")
    enc = E.CategoryEncoder.fit(rows.where(F.col("split") == "train"))
    return enc.transform(rows, keep=["split", *E.PASSTHROUGH_COLUMNS])


def unseen_test_values(spark: SparkSession, root: str) -> DataFrame:
    """Per encoded column: test rows, those with values unseen in training, and those with NULL."""
    return E.unseen_values(S.hash_split(T.bid_table(spark, root)))


def _scaled_split(spark: SparkSession, root: str, method: str) -> DataFrame:
    rows = S.hash_split(T.bid_table(spark, root)).select("split", "actualBidPrice", *SC.SCALED_COLUMNS)
    rows = rows.checkpoint(eager=True)
    stats = SC.fit_scaler(rows.where(F.col("split") == "train"))
    return SC.apply_scaler(rows, stats, method)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric inputs as z-scores under training-row mean and sample deviation."""
    return _scaled_split(spark, root, "zscore")


def minmax_scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric inputs rescaled to the training-row range."""
    return _scaled_split(spark, root, "minmax")


def remove_price_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Bid rows whose prices lie within the quartile fences (Q1 - k IQR, Q3 + k IQR)."""
    bids = stored(T.bid_table(spark, root), "bids")
    cols = ["clearPrice", "floorPrice", "actualBidPrice"]
    q = {(r["column"], r["q"]): r["quantile"] for r in P.exact_quantiles(bids, cols, (0.25, 0.75)).collect()}
    cond = F.lit(True)
    for c in cols:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is None:
            continue
        iqr = q3 - q1
        x = F.col(c)
        cond = cond & (x.isNull() | x.between(q1 - k * iqr, q3 + k * iqr))
    return bids.where(cond)


def tag_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pre-auction features with the two targets as label_price and label_status."""
    return tag(T.bid_table(spark, root))


def tag(bids: DataFrame) -> DataFrame:
    """Keep features known before the auction; name the targets label_price and label_status."""
    return bids.select(
        *PRE_AUCTION_FEATURES,
        F.col("actualBidPrice").alias("label_price"),
        F.col("actualResponseStatus").alias("label_status"),
    )


def export_bid_table_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the bid table as CSV with a header and read it back under the declared schema."""
    path = f"{job_dir(spark, 'export_bid_table_csv')}/bid_table_csv"
    files.write_csv(T.bid_table(spark, root), path)
    return files.read_csv(spark, path, BID_TABLE_DDL).select(*BID_TABLE_COLUMNS)


def export_encoded_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the encoded bid table as Parquet and read it back."""
    path = f"{job_dir(spark, 'export_encoded_parquet')}/encoded"
    files.write_parquet(encode_bids(spark, root), path)
    return spark.read.parquet(path)


def export_encoded_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the encoded bid table as CSV with vectors as JSON text, and read it back with vectors restored."""
    path = f"{job_dir(spark, 'export_encoded_csv')}/encoded_csv"
    encoded = encode_bids(spark, root)
    files.write_vectors_csv(encoded, path)
    return files.read_vectors_csv(spark, path, encoded.schema)


def feature_drift(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """How far each encoded column's values on a landed day have moved from the days before it."""
    bids = stored(B.bid_rows(T.bid_input(spark, root), keep=["day"], together=True).distinct(), "bids")
    return D.feature_drift(bids, days=days)


def sample_traffic(spark: SparkSession, root: str, share: float = 0.1, seed: int = 5) -> DataFrame:
    """Store the log rows of a share of the sessions, and estimate the whole log's totals from them."""
    path = f"{job_dir(spark, 'sample_traffic', tables=root)}/share={share}/seed={seed}"
    S.sample_traffic(T.auction_log(spark, root), share, seed).write.mode("overwrite").parquet(path)
    request = (F.col("eventType") == "AD_REQUEST") & ~F.col("sdkEvent")
    one = F.when(request, 1).otherwise(0)
    return S.estimate_totals(spark.read.parquet(path), share, {
        "log_rows": F.lit(1), "ad_requests": one,
        "filled_requests": F.when(F.col("winnerBidderGroup").isNotNull(), one).otherwise(0), "bids": one * bids_in_request()})
