"""Running aggregates and flattening over the landed event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsmith.functions.codes import event_date
from bidsmith.operators.bids import bid_rows
from bidsmith.schema import BID_TABLE_COLUMNS, BID_TABLE_INPUT_COLUMNS, AUCTION_LOG_DDL, _top_level


def as_log_rows(landed: DataFrame) -> DataFrame:
    """Landed records shaped as auction-log rows: fields a message does not carry are typed NULLs."""
    types = dict(_top_level(AUCTION_LOG_DDL))
    have = set(landed.columns)
    cols = [F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in BID_TABLE_INPUT_COLUMNS]
    return landed.select(*cols, "sessionId", "partition", "offset")


def stream_bid_rows(landed: DataFrame) -> DataFrame:
    """Winning and losing bid rows of each landed record, tagged with its partition and offset."""
    return bid_rows(as_log_rows(landed), keep=["partition", "offset"]).select(
        *BID_TABLE_COLUMNS, "partition", "offset"
    )


def daily_yield_stream(landed: DataFrame) -> DataFrame:
    """Running ad requests, fill rate and mean winning bid per UTC event date.

    Byte-identical redeliveries count once, however late they come, and late records
    count too.  The state therefore keeps a 32-byte digest of every request: use a state
    store that lives on disk.
    """
    req = landed.where((F.col("eventType") == "AD_REQUEST") & (F.col("sdkEvent") == F.lit(False)))
    dedup = req.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"])
    filled = F.col("winnerBidderGroup").isNotNull()
    return dedup.groupBy(event_date("eventTimestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ad_requests"),
        F.count(F.when(filled, F.lit(1))).alias("filled"),
        F.avg(F.when(filled, F.col("winBid"))).alias("mean_win_bid"),
    )


def finish_daily_yield(agg: DataFrame) -> DataFrame:
    return agg.select("day", "ad_requests", "filled",
                      (F.col("filled") / F.col("ad_requests")).alias("fill_rate"), "mean_win_bid")


def network_bid_counts(rows: DataFrame) -> DataFrame:
    """Running bid count and mean price per network and response status."""
    return rows.groupBy("actualNetworkId", "actualResponseStatus").agg(
        F.count(F.lit(1)).alias("bids"), F.avg("actualBidPrice").alias("mean_price")
    )
