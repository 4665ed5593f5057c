"""Jobs that run each day: the day's bids, the request model retrained on the days before, and its use.

The request model predicts a bid from what is known before the auction.  A model is stored
under the day it serves, and named in that day's metrics only once it is complete, so a job
that stops halfway leaves the earlier model in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.model.estimator import BidModel, fit_networks, regression_metrics, training_rows
from bidsmith.operators import bids as B
from bidsmith.operators import sampling as S
from bidsmith.operators.profile import drop_incomplete
from bidsmith.plans import tables as T
from bidsmith.plans.model_jobs import CATEGORIES, DEFAULT_EPOCHS, DENSE_INPUTS, LABEL, last_log_day, next_day_after_log
from bidsmith.schema import BID_TABLE_BID_DDL, BID_TABLE_COLUMNS, BID_TABLE_DDL, BID_TABLE_INPUT_COLUMNS
from bidsmith.session import job_dir, path_exists, stored
from bidsmith.sources.log import days_before

# Known only after the auction, so left out of models that score requests.
POST_AUCTION = ("clearPrice", "actualResponseStatus", "actualCampaignId", "actualCreativeId", "actualSeatId")
REQUEST_DENSE = [c for c in DENSE_INPUTS if c not in POST_AUCTION]
REQUEST_CATEGORIES = [c for c in CATEGORIES if c not in POST_AUCTION]
# Scalars without which a bid or call is not judged.
NEEDED = ["GDPRConsent", "dontTrack", "floorPrice"]
TRAINING_DAYS = 14
MIN_PRICES = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)


def window_bids(log: DataFrame, served: Sequence[str], days: int = TRAINING_DAYS) -> DataFrame:
    """The distinct bids of the `days` days before each served day, with that day as `model`.

    Each distinct bid is found once, with the days it landed on, and then sent to the windows
    that hold one of them.
    """
    read = sorted({d for day in served for d in days_before(day, days)})
    rows = B.bid_rows(log.where(F.col("day").isin(read)), keep=["day"], together=True)
    rows = rows.groupBy(*BID_TABLE_COLUMNS).agg(F.collect_set("day").alias("landed"))
    later = F.transform("landed", lambda d: F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add(F.to_date(d), n).cast("string")))
    windows = F.array_intersect(F.flatten(later), F.array(*map(F.lit, served)))
    return rows.select(F.explode(windows).alias("model"), *BID_TABLE_COLUMNS)


def fit_request_models(log: DataFrame, served: Sequence[str], days: int = TRAINING_DAYS,
                       epochs: int = DEFAULT_EPOCHS) -> tuple[BidModel, DataFrame]:
    """One model for each served day, trained side by side on the days before it; and all their complete rows.

    Vocabularies and statistics come from the train rows of each window alone.
    """
    rows = stored(drop_incomplete(S.hash_split(window_bids(log, served, days))), "windows")
    train = training_rows(rows.where(F.col("split") == "train"), REQUEST_DENSE, REQUEST_CATEGORIES, LABEL, F.col("model"))
    model, _ = fit_networks(train, REQUEST_DENSE, REQUEST_CATEGORIES, epochs=epochs)
    return model, rows


def _stored(spark: SparkSession, root: str, as_of: str) -> str:
    return f"{job_dir(spark, 'models', tables=root)}/request_model/as_of={as_of}"


def retrain(spark: SparkSession, root: str, as_of: str, days: int = TRAINING_DAYS, epochs: int = DEFAULT_EPOCHS,
            force: bool = True) -> DataFrame:
    """Train and store the request model of `as_of`; without `force`, a day already stored is skipped."""
    path = _stored(spark, root, as_of)
    if force or not path_exists(spark, f"{path}/metrics/_SUCCESS"):
        model, rows = fit_request_models(T.bid_input(spark, root), [as_of], days, epochs)
        run = uuid.uuid4().hex
        model.save(f"{path}/{run}")
        test = model.inputs(rows.where(F.col("split") == "test"), F.col("model"), LABEL)
        error = regression_metrics(model.predict(test))
        train_rows = rows.where(F.col("split") == "train").count()
        error.select(F.lit(as_of).cast("date").alias("as_of"), F.lit(train_rows).cast("long").alias("train_rows"),
                     F.col("rows").alias("test_rows"), F.col("mae").alias("test_mae"), F.col("mse").alias("test_mse"),
                     F.lit(run).alias("run")).write.mode("overwrite").parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics").drop("run")


def load_request_model(spark: SparkSession, root: str, as_of: str) -> BidModel:
    path = _stored(spark, root, as_of)
    return BidModel.load(spark, f"{path}/{spark.read.parquet(f'{path}/metrics').first()['run']}")


def request_model(spark: SparkSession, root: str, day: str, epochs: int = DEFAULT_EPOCHS) -> BidModel:
    """The stored model that serves `day`, trained first if there is none."""
    retrain(spark, root, day, epochs=epochs, force=False)
    return load_request_model(spark, root, day)


def latest_request_model(spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS) -> tuple[BidModel, str]:
    """The most recent stored request model and its day; one is trained if none is stored."""
    base = f"{job_dir(spark, 'models', tables=root)}/request_model"
    day = None
    if path_exists(spark, f"{base}/as_of=*/metrics/_SUCCESS"):
        day = spark.read.parquet(f"{base}/as_of=*/metrics").agg(F.max("as_of").cast("string")).first()[0]
    day = day or next_day_after_log(spark, root)
    return request_model(spark, root, day, epochs), day


def retrain_daily(spark: SparkSession, root: str, as_of: str | None = None, days: int = TRAINING_DAYS,
                  epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Rebuild and store the request model from the `days` days before `as_of`; report its test error."""
    return retrain(spark, root, as_of or next_day_after_log(spark, root), days, epochs)


def retrain_days(spark: SparkSession, root: str, served: Sequence[str], days: int = TRAINING_DAYS,
                 epochs: int = DEFAULT_EPOCHS) -> list[DataFrame]:
    """Backfill several run dates; dates already stored are skipped, so a restart resumes."""
    return [retrain(spark, root, d, days, epochs, force=False) for d in served]


def _landed_days(log: DataFrame) -> list[str]:
    return sorted(r[0] for r in log.select("day").distinct().collect())


def backtest(log: DataFrame, days: int = TRAINING_DAYS, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """How well the model of each landed day predicts the bids of that day.

    All models train in the same Spark jobs.  `label_variance` is the error of always guessing
    the day's mean price.
    """
    landed = _landed_days(log)
    served = [d for d in landed if set(days_before(d, days)) & set(landed)]
    model, _ = fit_request_models(log, served, days, epochs)
    rows = drop_incomplete(B.bid_rows(log.where(F.col("day").isin(served)), keep=["day"], together=True).distinct(), [*NEEDED, LABEL])
    scored = model.predict(model.inputs(rows, F.col("day"), LABEL, extra=["day"]))
    error = F.col("prediction") - F.col("label")
    return scored.groupBy("day").agg(
        F.count("*").alias("scored_rows"), F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"),
        F.var_pop("label").alias("label_variance"))


def backtest_daily_model(spark: SparkSession, root: str, days: int = TRAINING_DAYS, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Replay the daily retraining over the whole log and score each day's bids with the model that served it."""
    return backtest(T.bid_input(spark, root), days, epochs)


def candidate_networks(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Active networks that are no mediation networks, as candidates for the model of `day`."""
    known = T.ad_networks(spark, root).where(F.col("active") & ~F.col("isMediation"))
    return known.select(F.lit(day).alias("model"), F.col("networkId").alias("actualNetworkId"))


def score_with(model: BidModel, day: str, requests: DataFrame, networks: DataFrame, extra: Sequence[str]) -> DataFrame:
    """One scored row per request and candidate network."""
    inputs = model.inputs(requests, F.lit(day), extra=extra, without=["actualNetworkId"])
    return model.predict_pairs(inputs, networks, "actualNetworkId", "predicted_price").select(
        *extra, F.col("actualNetworkId").alias("networkId"), "predicted_price")


def score_requests(spark: SparkSession, root: str, day: str | None = None, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Predicted bid of every active non-mediation network for every ad request of `day`.

    Uses the stored request model of `day` (trained on the days before it),
    training and storing it first if it is missing.
    """
    day = day or last_log_day(spark, root)
    model = request_model(spark, root, day, epochs)
    log = T.auction_log(spark, root, [*BID_TABLE_INPUT_COLUMNS, "sessionId"], BID_TABLE_BID_DDL)
    requests = B.request_features(log.where(F.col("day") == day), keep=["sessionId", "eventTimestamp"])
    return score_with(model, day, requests, candidate_networks(spark, root, day), ["sessionId", "eventTimestamp"])


def gate(scored: DataFrame, min_price: float = 0.01, explore: float = 0.05) -> DataFrame:
    """Add `explore` (a stable hash of request and network picks about `explore` of pairs) and `send`."""
    bucket = S.hash_bucket(["sessionId", "eventTimestamp", "networkId"], 10_000, "explore")
    return scored.withColumn("explore", bucket < F.lit(int(round(explore * 10_000)))).withColumn(
        "send", F.col("explore") | (F.col("predicted_price") >= F.lit(min_price))
    )


def gate_requests(spark: SparkSession, root: str, day: str | None = None, min_price: float = 0.01,
                  explore: float = 0.05, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Which (request, network) pairs to ask: predicted high enough, or picked for exploration."""
    return gate(score_requests(spark, root, day, epochs), min_price, explore)


def savings(calls: DataFrame, min_prices: Sequence[float] = MIN_PRICES) -> DataFrame:
    """Calls, wins and winning value that a gate would skip, for each minimum price, in one pass.

    Calls are first summed by the number of minimum prices they reach, and those few sums are
    then added up for each minimum.
    """
    steps = sorted(set(map(float, min_prices)))
    reached = sum((F.col("prediction") >= p).cast("int") for p in steps)
    won = F.col("actualResponseStatus") == 0
    value = F.when(won, F.coalesce(F.nanvl(LABEL, F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    sums = calls.groupBy(reached.alias("reached")).agg(F.count("*").alias("calls"), F.count_if(won).alias("wins"), F.sum(value).alias("win_value"))
    each = sums.select("*", F.posexplode(F.array(*map(F.lit, steps))).alias("step", "min_price"))
    skipped = F.col("reached") <= F.col("step")
    measures = ["calls", "wins", "win_value"]
    return each.groupBy("min_price").agg(*[F.sum(c).alias(c) for c in measures],
                                         *[F.sum(F.when(skipped, F.col(c)).otherwise(0)).alias(f"skipped_{c}") for c in measures])


def gate_savings(spark: SparkSession, root: str, day: str | None = None, min_prices: Sequence[float] = MIN_PRICES,
                 epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """What gates at several minimum predicted prices would have saved and lost on `day`, without exploration."""
    day = day or last_log_day(spark, root)
    model = request_model(spark, root, day, epochs)
    calls = drop_incomplete(B.bid_table(T.bid_input(spark, root).where(F.col("day") == day)), NEEDED)
    return savings(model.predict(model.inputs(calls, F.lit(day), extra=[LABEL, "actualResponseStatus"])), min_prices)


def append_days(spark: SparkSession, root: str, days: Sequence[str], path: str) -> DataFrame:
    """Build the bid table of each landed day into the day-partitioned table at `path`, and return these days.

    Duplicates are removed within a day.  A day is written to its own partition alone, so days may
    come in any order, a rerun leaves the others untouched, and a day that has lost its rows ends up empty.
    """
    log = T.bid_input(spark, root)
    for day in dict.fromkeys(days):
        B.bid_table(log.where(F.col("day") == F.lit(day))).write.mode("overwrite").parquet(f"{path}/day={day}")
    table = spark.read.schema(BID_TABLE_DDL + ", day string").parquet(path)
    return table.where(F.col("day").isin(list(days))).select(*BID_TABLE_COLUMNS, "day")


def append_daily_bids(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> DataFrame:
    """The day-partitioned bid table after appending the given days (default: all landed days)."""
    days = days if days is not None else _landed_days(T.auction_log(spark, root, ["day"]))
    return append_days(spark, root, days, f"{job_dir(spark, 'append_daily_bids', tables=root)}/bids")
