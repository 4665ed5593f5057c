"""Preparation of training data, and training, testing and comparing bid-price networks.

All jobs take a SparkSession and a tables folder.  Outputs and models are
written under the session's shared folder (`spark.checkpoint.dir`) so that
reruns replace them and later jobs can load them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsmith.model.estimator import BidModel, fit_networks, input_rows, regression_metrics, training_rows
from bidsmith.model.network import NetworkShape
from bidsmith.operators import bids as B
from bidsmith.operators import encoding as E
from bidsmith.operators import sampling as S
from bidsmith.operators.profile import drop_incomplete
from bidsmith.plans import tables as T
from bidsmith.schema import BID_TABLE_COLUMNS
from bidsmith.session import job_dir, stored
from bidsmith.sources.log import scan_last_days

# Scalar inputs of the full bid model, scaled with training statistics, and its categorical inputs.
DENSE_INPUTS = ["GDPRConsent", "dontTrack", "genderBool", "clearPrice", "floorPrice", "actualResponseStatus"]
CATEGORIES = [c for c, _ in E.ENCODED_COLUMNS]
LABEL = "actualBidPrice"
# Calendar columns removed by the "no_time" variant of the feature ablation.
TIME_INPUTS = ["month", "dayOfMonth", "hour", "minute", "dayofweek"]
DEFAULT_EPOCHS = 100
# The two network designs compared by `compare_network_shapes`.
SHAPES = {"relu_64": NetworkShape(), "sigmoid_100": NetworkShape((100, 100), "sigmoid", 0.10)}


def next_day_after_log(spark: SparkSession, root: str) -> str:
    """The day after the latest landed day: the default run date of the daily jobs."""
    return (dt.date.fromisoformat(last_log_day(spark, root)) + dt.timedelta(days=1)).isoformat()


def last_log_day(spark: SparkSession, root: str) -> str:
    return T.auction_log(spark, root, ["day"]).agg(F.max("day")).first()[0]


def split_bids(spark: SparkSession, root: str, as_of: str | None = None, days: int = 1) -> DataFrame:
    """The bid table of the last `days` days before `as_of`, split 70/30 at random (seed 18)."""
    log = scan_last_days(T.bid_input(spark, root), as_of or next_day_after_log(spark, root), days)
    return stored(S.random_split(B.bid_table(log), 0.7, 18), "split_bids")


def prepare_training_data(spark: SparkSession, root: str, as_of: str | None = None, days: int = 1) -> DataFrame:
    """Train and test rows of the encoded bid table of the last `days` days before `as_of`.

    Vocabularies cover all selected rows.  The rows are written in random order, train and test
    set apart, over the earlier output for the same day.
    """
    as_of = as_of or next_day_after_log(spark, root)
    rows = split_bids(spark, root, as_of, days)
    out = f"{job_dir(spark, 'prepare_training_data', tables=root)}/as_of={as_of}/days={days}"
    return E.CategoryEncoder.fit(rows).write(rows, out, ["split", *E.PASSTHROUGH_COLUMNS], split_by="split", shuffle=18)


def _complete(rows: DataFrame, split: str) -> DataFrame:
    return drop_incomplete(rows.where(F.col("split") == split), [*DENSE_INPUTS, LABEL])


def fit_bid_model(rows: DataFrame, epochs: int, shape: NetworkShape = NetworkShape()) -> tuple[BidModel, DataFrame]:
    """The full bid model, trained on the complete train rows of a split bid table, and its history."""
    inputs = training_rows(_complete(rows, "train"), DENSE_INPUTS, CATEGORIES, LABEL)
    return fit_networks(inputs, DENSE_INPUTS, CATEGORIES, shape, epochs)


def train_bid_model(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Per-epoch training and validation error of the bid-price network (saved as a table)."""
    _, history = fit_bid_model(split_bids(spark, root), epochs)
    path = f"{job_dir(spark, 'train_bid_model', tables=root)}/history"
    history.drop("model").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _scored_test(spark: SparkSession, root: str, epochs: int, extra: Sequence[str] = ()) -> DataFrame:
    rows = split_bids(spark, root)
    model, _ = fit_bid_model(rows, epochs)
    return model.predict(model.inputs(_complete(rows, "test"), label=LABEL, extra=extra))


def evaluate_bid_model(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Test rows scored, with mean absolute and squared error."""
    return regression_metrics(_scored_test(spark, root, epochs)).select(F.col("rows").alias("test_rows"), "mae", "mse")


def bid_model_error_by_network(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Test error of the bid model per ad network."""
    return regression_metrics(_scored_test(spark, root, epochs, ["actualNetworkId"]), by=["actualNetworkId"])


def predict_bid_price(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """One predicted price per bid row of the whole table; missing scalars count as their mean."""
    model, _ = fit_bid_model(split_bids(spark, root), epochs)
    return model.predict(model.inputs(T.bid_table(spark, root), label=LABEL)).select("label", "prediction")


def save_and_reload_model(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Predictions of the trained model and of its stored copy, which encodes and scales the test rows by itself."""
    rows = split_bids(spark, root)
    model, _ = fit_bid_model(rows, epochs)
    path = f"{job_dir(spark, 'models', tables=root)}/bid_model"
    model.save(path)
    loaded = BidModel.load(spark, path)
    test = rows.where(F.col("split") == "test")
    both = model.predict(model.inputs(test, extra=test.columns), "predicted")
    return loaded.predict(loaded.inputs(both, extra=["predicted"]), "reloaded").select("predicted", "reloaded")


def trial_prediction(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Predictions of the untrained network for the first few training rows, to see that both fit together."""
    needed = ["GDPRConsent", "dontTrack", "clearPrice", "floorPrice", LABEL, "actualResponseStatus"]
    train = drop_incomplete(S.hash_split(T.bid_table(spark, root)).where(F.col("split") == "train"), needed)
    train = stored(train, "train_rows")
    model, _ = fit_networks(training_rows(train, DENSE_INPUTS, CATEGORIES, LABEL), DENSE_INPUTS, CATEGORIES, epochs=0)
    order = [F.col(c).asc_nulls_first() for c in BID_TABLE_COLUMNS]
    first = train.orderBy(*order).limit(rows)
    first = first.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    return model.predict(model.inputs(first, label=LABEL, extra=["position"])).select("position", "label", "prediction")


def _side_by_side(rows: DataFrame, variants: Mapping[str, Sequence[str]], split: str) -> DataFrame:
    """Input rows of one side of the split for every variant, each without its own list of inputs."""
    part, read = _complete(rows, split), training_rows if split == "train" else input_rows
    return reduce(DataFrame.union, [read(part, DENSE_INPUTS, CATEGORIES, model=F.lit(name), label=LABEL, without=without)
                                    for name, without in variants.items()])


def feature_ablation(spark: SparkSession, root: str, groups: Mapping[str, Sequence[str]] | None = None,
                     epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Test error of the bid model with all inputs and with each feature group removed.

    A group lists the bid-table columns to leave out.  All variants train side by side.
    """
    rows = stored(S.hash_split(T.bid_table(spark, root)), "split_bids")
    variants = {"all": [], "no_time": TIME_INPUTS, **(groups or {})}
    model, _ = fit_networks(_side_by_side(rows, variants, "train"), DENSE_INPUTS, CATEGORIES, epochs=epochs)
    test = _side_by_side(rows, variants, "test").withColumn("variant", F.col("model"))
    return regression_metrics(model.predict(test), by=["variant"]).withColumnRenamed("rows", "test_rows")


def compare_network_shapes(spark: SparkSession, root: str, shapes: Mapping[str, NetworkShape] = SHAPES,
                           epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Size and test error of several network designs, trained on the same rows."""
    rows = stored(S.hash_split(T.bid_table(spark, root)), "split_bids")
    widths = E.distinct_value_counts(rows.where(F.col("split") == "train")).agg(F.sum("width")).first()[0]
    found = []
    for name, shape in shapes.items():
        model, _ = fit_bid_model(rows, epochs, shape)
        error = regression_metrics(model.predict(model.inputs(_complete(rows, "test"), label=LABEL)))
        size = shape.parameters(widths + len(DENSE_INPUTS))
        found.append(error.select(F.lit(name).alias("shape"), F.lit(size).cast("long").alias("parameters"),
                                  F.col("rows").alias("test_rows"), "mae", "mse"))
    return reduce(DataFrame.union, found)


def fit_response_status(spark: SparkSession, root: str, max_iter: int = 30, features: int = 1 << 14,
                        shrinkage: float = 0.1) -> DataFrame:
    """Multinomial classifier of the response status from pre-auction features, scored on the hash-split test rows.

    Categories are hashed to a fixed number of features, so the coefficients do not grow with the vocabulary.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    from bidsmith.plans.feature_queries import PRE_AUCTION_FEATURES

    rows = drop_incomplete(S.hash_split(T.bid_table(spark, root)), [*PRE_AUCTION_FEATURES, "actualResponseStatus"])
    texts = [c for c in PRE_AUCTION_FEATURES if c != "floorPrice"]
    rows = rows.select("split", F.col("actualResponseStatus").cast("double").alias("label"), "floorPrice",
                       *[F.col(c).cast("string").alias(c) for c in texts])
    hasher = FeatureHasher(inputCols=PRE_AUCTION_FEATURES, outputCol="features", numFeatures=features)
    rows = hasher.transform(rows).select("split", "label", "features").checkpoint(eager=True)
    # With few complete rows and many features the class priors must dominate: shrinkage is strong, and features
    # are not standardised, which would scale rare categories up.
    lr = LogisticRegression(maxIter=max_iter, regParam=shrinkage, standardization=False, family="multinomial")
    clf = lr.fit(rows.where(F.col("split") == "train"))
    pred = clf.transform(rows.where(F.col("split") == "test")).select(
        F.col("label").cast("int").alias("truth"), F.col("prediction").cast("int").alias("pred"))
    pairs = pred.select(F.inline(F.array(
        F.struct(F.col("truth").alias("status"), F.lit(1).alias("t"), F.lit(0).alias("p"),
                 (F.col("truth") == F.col("pred")).cast("int").alias("c")),
        F.struct(F.col("pred").alias("status"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("c")),
    )))
    return pairs.groupBy("status").agg(F.sum("t").alias("test_rows"), F.sum("p").alias("predicted_rows"), F.sum("c").alias("correct"))
