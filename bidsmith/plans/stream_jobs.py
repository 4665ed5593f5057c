"""Stream jobs over the raw message topic, and batch reports on its health.

Each job reads `auction_messages` of a tables folder as a stream, runs to the
end of the available records (`availableNow`), and returns its output table.
Progress and output lie in the shared folder, in one place for each tables
folder, where the next application finds them and goes on from there.  Run with a
processing-time trigger instead, the same code lands or aggregates records as
they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.operators.bids import request_features
from bidsmith.plans import tables as T
from bidsmith.plans.daily_jobs import candidate_networks, latest_request_model, score_with
from bidsmith.session import job_dir, path_exists
from bidsmith.sources.log import read_message_stream, table_path
from bidsmith.streaming import landing as L
from bidsmith.streaming import metrics as M

# State of running aggregates is kept on the executors' disks, not in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SCORES_DDL = "partition int, offset bigint, networkId bigint, predicted_price double"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records: a single file, or a folder to which files are added."""
    path = table_path(root, "auction_messages")
    if path_exists(spark, f"{path}/*"):
        return read_message_stream(spark, path)
    return read_message_stream(spark, root, file_glob="auction_messages.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def land(spark: SparkSession, root: str, folder: str) -> tuple[str, str]:
    """Land every available message of `root` into `folder`; returns (landed, quarantine) paths."""
    landed, quarantine = f"{folder}/landed", f"{folder}/quarantine"
    _run(L.start_landing(spark, _stream(spark, root), landed, quarantine, f"{folder}/_checkpoint"))
    return landed, quarantine


def land_auction_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages landed as log rows, partitioned by the UTC day and hour of the broker time."""
    landed, _ = land(spark, root, job_dir(spark, "land_auction_events", tables=root))
    return L.read_landed(spark, landed).select(*L.LANDED_COLUMNS)


def malformed_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages per validation outcome: null_value, not_json, missing_event_time, wrong_type or ok."""
    parsed = L.parse_messages(T.messages(spark, root))
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def redelivered_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC broker date: messages, NULL values, distinct values, and redelivered copies."""
    msgs = T.messages(spark, root)
    micros = F.unix_micros(F.col("timestamp"))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    per_value = msgs.groupBy(day.alias("day"), "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("day")
        .agg(
            F.sum("n").alias("messages"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
            F.count(F.when(F.col("value").isNotNull(), F.lit(1))).alias("distinct_values"),
        )
        .withColumn("redelivered", F.col("messages") - F.col("null_values") - F.col("distinct_values"))
    )


def replay_message_range(spark: SparkSession, root: str, partition: int = 0, first: int | None = None,
                         last: int | None = None) -> DataFrame:
    """Land everything, then re-land one offset range of one partition; the table must not change.

    Without an explicit range, the middle half of the partition's offsets is replayed.
    """
    folder = job_dir(spark, "land_auction_events", tables=root)
    landed, quarantine = land(spark, root, folder)
    msgs = T.messages(spark, root)
    if first is None or last is None:
        q = msgs.where(F.col("partition") == partition).agg(
            F.percentile_approx("offset", [0.25, 0.75], 10_000).alias("q")
        ).first()["q"]
        first, last = (q[0], q[1]) if q else (0, -1)
    L.replay_range(spark, msgs, partition, first, last, landed, quarantine)
    return L.read_landed(spark, landed).select(*L.LANDED_COLUMNS)


def _ok_stream(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_messages(_stream(spark, root)).where(F.col("reason") == "ok")


def stream_bid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Winning and losing bid rows of each valid message, appended exactly once by the file sink."""
    folder = job_dir(spark, "stream_bid_rows", tables=root)
    rows = M.stream_bid_rows(_ok_stream(spark, root))
    q = (rows.writeStream.format("parquet").option("path", f"{folder}/rows")
         .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{folder}/rows")


def _complete_to_table(agg: DataFrame, folder: str) -> str:
    """Run a running aggregate; after each micro-batch the whole result replaces the output table."""
    path = f"{folder}/result"
    spark = agg.sparkSession
    before = spark.conf.get(STATE_STORE, None)

    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(path)

    spark.conf.set(STATE_STORE, ON_DISK)
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", f"{folder}/_checkpoint")
         .foreachBatch(write).trigger(availableNow=True).start())
    # A started query keeps its settings.
    spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    _run(q)
    return path


def stream_daily_yield(spark: SparkSession, root: str) -> DataFrame:
    """Running daily fill rate and mean winning bid over the stream, redeliveries counted once."""
    folder = job_dir(spark, "stream_daily_yield", tables=root)
    path = _complete_to_table(M.daily_yield_stream(_ok_stream(spark, root)), folder)
    return M.finish_daily_yield(spark.read.parquet(path))


def stream_network_bid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running bid count and mean price per network and response status over the stream."""
    folder = job_dir(spark, "stream_network_bid_counts", tables=root)
    path = _complete_to_table(M.network_bid_counts(M.stream_bid_rows(_ok_stream(spark, root))), folder)
    return spark.read.parquet(path)


def score_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score each valid incoming ad request against every active non-mediation network.

    Uses the latest request model stored by the daily retraining (training one
    first when none is stored).  Each micro-batch owns a partition of the output, which
    a second run of the batch replaces.
    """
    model, day = latest_request_model(spark, root)
    networks = candidate_networks(spark, root, day)
    folder = job_dir(spark, "score_requests_stream", tables=root)

    def score(messages: DataFrame, batch: int) -> None:
        requests = request_features(M.as_log_rows(L.parse_messages(messages).where(F.col("reason") == "ok")), keep=["partition", "offset"])
        scored = score_with(model, day, requests, networks, ["partition", "offset"])
        # Predictions have single precision, so nothing is lost by storing them in it.
        scored.withColumn("predicted_price", F.col("predicted_price").cast("float")).write.mode("overwrite").option(
            "compression", "zstd").parquet(f"{folder}/scores/batch={batch}")

    _run(_stream(spark, root).writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
         .foreachBatch(score).trigger(availableNow=True).start())
    return spark.read.schema(SCORES_DDL).parquet(f"{folder}/scores").drop("batch")
