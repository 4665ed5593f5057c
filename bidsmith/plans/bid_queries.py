"""Queries over the bid table and the raw log.

Each function takes a SparkSession and a tables folder (holding
`auction_log.parquet` and `ad_networks.parquet`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.operators import bids as B
from bidsmith.operators import drift
from bidsmith.operators import reports as R
from bidsmith.plans import tables as T
from bidsmith.schema import BID_TABLE_COLUMNS


def build_bid_table(spark: SparkSession, root: str) -> DataFrame:
    """The 42-column table of distinct winning and losing bids."""
    return T.bid_table(spark, root)


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Each ad request's 36 features and its winning bid's raw fields."""
    return B.request_features(T.bid_input(spark, root))


def winning_bids(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled RTB, Non-RTB or PMN ad request of format 1, 2 or 4."""
    return B.winning_bids(T.bid_input(spark, root))


def losing_bids(spark: SparkSession, root: str) -> DataFrame:
    """The kept answers of other networks, one row per element of `bids`."""
    return B.losing_bids(T.bid_input(spark, root))


def bid_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every ad request's `bids`, requests without bids kept."""
    cols = ["eventType", "sdkEvent", "sessionId", "eventTimestamp", "publisherId", "bids"]
    return B.bid_elements(T.auction_log(spark, root, cols))


def bids_by_network_status(spark: SparkSession, root: str) -> DataFrame:
    """Bid count and mean price per network and response status."""
    return B.bids_by_network_status(T.bid_table(spark, root))


def bid_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each stage of the bid-table build."""
    return funnel_counts(T.bid_input(spark, root))


def funnel_counts(log: DataFrame, size: int | None = None) -> DataFrame:
    """Stage counts of the bid-table build over any log.

    All request-level counts come from one aggregate over the scan: the number
    of winning rows, array elements and kept losing bids of each request are
    computed as columns and summed.  Only the distinct bid rows need the full
    flatten and its shuffle.  `size` is the log's number of rows, if known.
    """
    from bidsmith.operators.bids import EXCLUDED_STATUSES, MEDIATION_NETWORKS, WINNER_FORMATS, WINNER_GROUPS
    from bidsmith.functions.codes import response_status_code

    req = B.filter_ad_requests(log)
    n_el = R.bids_in_request()
    kept = F.filter(
        "bids",
        lambda b: b.isNotNull()
        & ~b["networkId"].isin(list(MEDIATION_NETWORKS))
        & ~b["responseStatus"].isin(list(EXCLUDED_STATUSES)),
    )
    no_bids = F.col("bids").isNull()
    n_lose = F.when(no_bids, F.lit(0)).otherwise(F.size(kept))
    n_null = F.when(no_bids, F.lit(0)).otherwise(
        F.size(F.filter(kept, lambda b: response_status_code(b["responseStatus"]).isNull()))
    )
    win = F.col("winnerBidderGroup").isin(list(WINNER_GROUPS)) & F.col("adFormat").isin(list(WINNER_FORMATS))
    per_request = req.agg(
        F.count(F.lit(1)).alias("ad_requests"),
        F.count(F.when(n_el == 0, F.lit(1))).alias("ad_requests_without_bids"),
        F.count(F.when(win, F.lit(1))).alias("winning_bids"),
        F.sum(F.greatest(n_el, F.lit(1))).alias("bid_elements"),
        F.sum(n_lose).alias("losing_bids"),
        F.sum(n_null).alias("losing_null_status"),
    )
    log_rows = log.agg(F.count(F.lit(1)).alias("log_rows"))
    bid_rows = B.bid_table(log, log_rows=size).agg(F.count(F.lit(1)).alias("bid_rows"))
    parts = [
        (log_rows, ["log_rows"]),
        (per_request, ["ad_requests", "ad_requests_without_bids", "winning_bids", "bid_elements", "losing_bids",
                       "losing_null_status"]),
        (bid_rows, ["bid_rows"]),
    ]
    out = None
    for df, stages in parts:
        rows = df.select(
            F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long")
                                         .alias("rows")) for s in stages]))
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def network_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Bids, wins, win rate and mean won/lost price per network, with its directory name."""
    return R.network_win_rate(T.bid_table(spark, root), T.ad_networks(spark, root))


def hourly_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Winning bids and mean price per UTC day of week and hour."""
    return R.hourly_price_profile(T.bid_table(spark, root))


def bid_price_quantiles_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile bid price per network."""
    return R.bid_price_quantiles_by_network(T.bid_table(spark, root))


def publisher_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Events, impressions and billable revenue per publisher and landed day."""
    cols = ["publisherId", "day", "eventType", "billable", "publisherGross", "publisherNet"]
    return R.publisher_daily_revenue(T.auction_log(spark, root, cols))


def below_floor_share_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Share of each publisher's losing bids that were below the floor."""
    return R.below_floor_share_by_publisher(B.losing_bids(T.bid_input(spark, root)))


def clearing_price_gap_by_auction_type(spark: SparkSession, root: str) -> DataFrame:
    """Winning bid against clearing price, per auction type."""
    return R.clearing_price_gap_by_auction_type(B.winning_bids(T.bid_input(spark, root)))


def auction_competition_depth(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of bids per ad request and ad format."""
    return R.auction_competition_depth(T.auction_log(spark, root, ["eventType", "sdkEvent", "adFormat", "bids"],
                                                     "struct<networkId: bigint>"))


def unknown_network_ids(spark: SparkSession, root: str) -> DataFrame:
    """Network ids in the log that the network directory lacks."""
    log = T.auction_log(spark, root, ["adNetworkId", "bids"], "struct<networkId: bigint>")
    return R.unknown_network_ids(log, T.ad_networks(spark, root))


def log_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, late rows and rows without time per landed day and hour."""
    return R.log_partition_counts(T.auction_log(spark, root, None))


def daily_yield(spark: SparkSession, root: str) -> DataFrame:
    """Ad requests, fill rate and mean winning bid per UTC event day."""
    cols = ["eventType", "sdkEvent", "eventTimestamp", "winnerBidderGroup", "winBid"]
    return R.daily_yield(T.auction_log(spark, root, cols))


def union_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bid rows merged away by duplicate removal, per network."""
    return R.union_duplicate_counts(B.bid_rows(T.bid_input(spark, root)).select(*BID_TABLE_COLUMNS))


def field_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw strings of each coded field with their code and frequency."""
    cols = ["eventType", "sdkEvent", "auctionType", "connectionType", "inventoryType", "iabLocationType",
            "gender", "deviceOs", "bids"]
    return R.field_code_audit(T.auction_log(spark, root, cols, "struct<responseStatus: string>"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (event day, landed day) where the two differ."""
    return R.late_event_report(T.auction_log(spark, root, ["eventTimestamp", "day"]))


def network_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Median winning price per network and day, and its change from the day before."""
    columns = ["eventType", "sdkEvent", "eventTimestamp", "winnerBidderGroup", "adFormat", "adNetworkId", "winBid"]
    return drift.network_price_drift(T.auction_log(spark, root, columns))


def floor_price_effect(spark: SparkSession, root: str, width: float = 0.5) -> DataFrame:
    """Fill rate and mean clearing price per publisher and band of floor prices."""
    columns = ["eventType", "sdkEvent", "publisherId", "floorPrice", "clearPrice", "winnerBidderGroup"]
    return drift.floor_price_effect(T.auction_log(spark, root, columns), width)
