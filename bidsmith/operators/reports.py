"""Aggregate reports over the auction log and the bid table.

Every report is one scan followed by hash aggregation with a map-side partial
aggregate, so a publisher or network holding a large share of the rows is
combined inside each task before anything is shuffled.  The network directory
is joined only after it has been checked to be small (`broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsmith.functions.codes import event_date
from bidsmith.operators.bids import filter_ad_requests
from bidsmith.operators.util import broadcast_if_small


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def network_win_rate(bids: DataFrame, networks: DataFrame) -> DataFrame:
    """Per network: bids, wins (status 0), win rate, mean winning and losing price, and its name."""
    won = F.col("actualResponseStatus") == F.lit(0)
    stats = bids.groupBy("actualNetworkId").agg(
        F.count(F.lit(1)).alias("bids"),
        _count_if(won).alias("wins"),
        F.avg(F.when(won, F.col("actualBidPrice"))).alias("mean_won_price"),
        F.avg(F.when(~won | F.col("actualResponseStatus").isNull(), F.col("actualBidPrice"))).alias(
            "mean_lost_price"
        ),
    )
    names = broadcast_if_small(
        networks.select(F.col("networkId").alias("actualNetworkId"), "networkName", "isMediation")
    )
    return stats.join(names, "actualNetworkId", "left").select(
        "actualNetworkId",
        "bids",
        "wins",
        _ratio(F.col("wins"), F.col("bids")).alias("win_rate"),
        "mean_won_price",
        "mean_lost_price",
        "networkName",
        "isMediation",
    )


def hourly_price_profile(bids: DataFrame) -> DataFrame:
    """Winning bids and their mean price per UTC (day of week, hour) of the event."""
    return (
        bids.where(F.col("actualResponseStatus") == F.lit(0))
        .groupBy("dayofweek", "hour")
        .agg(F.count(F.lit(1)).alias("wins"), F.avg("actualBidPrice").alias("mean_price"))
    )


def bid_price_quantiles_by_network(bids: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile bid price per network.

    Uses mergeable quantile sketches (relative rank error 1/accuracy), which are
    combined map-side, so a network with a third of all bids costs no more than
    any other.
    """
    q = F.percentile_approx("actualBidPrice", [0.5, 0.9, 0.99], accuracy)
    return (
        bids.where(F.col("actualBidPrice").isNotNull())
        .groupBy("actualNetworkId")
        .agg(F.count(F.lit(1)).alias("priced_bids"), q.alias("q"))
        .select(
            "actualNetworkId",
            "priced_bids",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def publisher_daily_revenue(log: DataFrame) -> DataFrame:
    """Per publisher and landed day: events, impressions, billable events and billable revenue."""
    billable = F.col("billable") == F.lit(True)
    return log.groupBy("publisherId", "day").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("eventType") == F.lit("IMPRESSION")).alias("impressions"),
        _count_if(billable).alias("billable_events"),
        F.coalesce(F.sum(F.when(billable, F.col("publisherGross"))), F.lit(0.0)).alias("publisher_gross"),
        F.coalesce(F.sum(F.when(billable, F.col("publisherNet"))), F.lit(0.0)).alias("publisher_net"),
    )


def below_floor_share_by_publisher(losers: DataFrame) -> DataFrame:
    """Per publisher: losing bids, those rejected below the floor (status 1), and their share."""
    return (
        losers.groupBy("publisherId")
        .agg(
            F.count(F.lit(1)).alias("losing"),
            _count_if(F.col("actualResponseStatus") == F.lit(1)).alias("below_floor"),
        )
        .withColumn("share", _ratio(F.col("below_floor"), F.col("losing")))
    )


def clearing_price_gap_by_auction_type(winners: DataFrame) -> DataFrame:
    """Per auction type: winners, mean winning bid, mean clearing price and mean clear/bid ratio."""
    price, clear = F.col("actualBidPrice"), F.col("clearPrice")
    ratio = F.when(price.isNotNull() & clear.isNotNull() & (price > 0), clear / price)
    return winners.groupBy("auctionTypeInt").agg(
        F.count(F.lit(1)).alias("winners"),
        F.avg(price).alias("mean_win_price"),
        F.avg(clear).alias("mean_clear_price"),
        F.avg(ratio).alias("mean_clear_ratio"),
    )


def bids_in_request(bids: Column | str = "bids") -> Column:
    """Number of elements of a bids array, NULL elements included; 0 for a NULL array."""
    b = F.col(bids) if isinstance(bids, str) else bids
    return F.when(b.isNull(), F.lit(0)).otherwise(F.size(b)).cast("int")


def auction_competition_depth(log: DataFrame) -> DataFrame:
    """Histogram of bids per ad request, per ad format."""
    return (
        filter_ad_requests(log)
        .select("adFormat", bids_in_request().alias("bids_in_request"))
        .groupBy("adFormat", "bids_in_request")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def unknown_network_ids(log: DataFrame, networks: DataFrame) -> DataFrame:
    """Network ids used by the log (as winner or in bids) that the directory lacks.

    One scan yields both kinds of id; the anti-join against the (size-checked,
    broadcast) directory runs before aggregation so only unknown ids are shuffled.
    """
    ids_t = "array<struct<networkId:bigint,w:int,e:int>>"
    winner = F.when(
        F.col("adNetworkId").isNotNull(),
        F.array(F.struct(F.col("adNetworkId").alias("networkId"), F.lit(1).alias("w"), F.lit(0).alias("e"))),
    ).otherwise(F.array().cast(ids_t))
    elements = F.transform(
        F.filter(F.coalesce(F.col("bids.networkId"), F.array().cast("array<bigint>")), lambda x: x.isNotNull()),
        lambda x: F.struct(x.alias("networkId"), F.lit(0).alias("w"), F.lit(1).alias("e")),
    )
    ids = log.select(F.inline(F.concat(winner, elements)))
    known = broadcast_if_small(networks.select("networkId"))
    return (
        ids.join(known, "networkId", "left_anti")
        .groupBy("networkId")
        .agg(F.sum("w").cast("long").alias("winner_rows"), F.sum("e").cast("long").alias("bid_elements"))
    )


def log_partition_counts(log: DataFrame) -> DataFrame:
    """Per landed (day, hour): rows, distinct rows, late rows and rows without event time.

    Rows are first grouped on all their columns (exact, no hashing shortcuts),
    keeping each distinct row's multiplicity; the per-partition counts are then
    sums over that much smaller table.
    """
    cols = log.columns
    ts = F.col("eventTimestamp")
    distinct = log.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    late = ts.isNotNull() & (event_date(ts) < F.to_date(F.col("day")))
    return distinct.groupBy("day", "hour").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(F.when(ts.isNull(), F.col("_n"))), F.lit(0)).alias("no_time_rows"),
    )


def daily_yield(log: DataFrame) -> DataFrame:
    """Per UTC event date: ad requests, those filled by a winner, fill rate and mean winning bid."""
    filled = F.col("winnerBidderGroup").isNotNull()
    return (
        filter_ad_requests(log)
        .where(F.col("eventTimestamp").isNotNull())
        .groupBy(event_date("eventTimestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("ad_requests"),
            _count_if(filled).alias("filled"),
            F.avg(F.when(filled, F.col("winBid"))).alias("mean_win_bid"),
        )
        .select("day", "ad_requests", "filled", _ratio(F.col("filled"), F.col("ad_requests")).alias("fill_rate"),
                "mean_win_bid")
    )


def union_duplicate_counts(rows: DataFrame) -> DataFrame:
    """Per network: winning plus losing rows before and after duplicate removal."""
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct.groupBy("actualNetworkId")
        .agg(F.sum("_n").alias("before"), F.count(F.lit(1)).alias("after"))
        .withColumn("removed", F.col("before") - F.col("after"))
    )


# Coded request fields audited by `field_code_audit`, with the bid-table code of each.
def _audited_fields() -> list[tuple[str, Column]]:
    from bidsmith.functions import codes

    return [
        ("auctionType", codes.auction_type_code("auctionType")),
        ("connectionType", codes.connection_type_code("connectionType")),
        ("inventoryType", codes.inventory_type_code("inventoryType")),
        ("iabLocationType", codes.location_type_code("iabLocationType")),
        ("gender", codes.gender_flag("gender").cast("int")),
        ("deviceOs", codes.device_os_code("deviceOs")),
    ]


def field_code_audit(log: DataFrame) -> DataFrame:
    """Which raw strings reach each coded field, the code each gets, and how often."""
    from bidsmith.functions.codes import response_status_code

    t = "array<struct<field:string,raw_value:string,code:int>>"
    request_fields = F.array(
        *[F.struct(F.lit(n).alias("field"), F.col(n).alias("raw_value"), c.alias("code")) for n, c in _audited_fields()]
    )
    statuses = F.coalesce(
        F.transform(
            "bids",
            lambda b: F.struct(
                F.lit("responseStatus").alias("field"),
                b["responseStatus"].alias("raw_value"),
                response_status_code(b["responseStatus"]).alias("code"),
            ),
        ).cast(t),
        F.array().cast(t),
    )
    pairs = filter_ad_requests(log).select(F.inline(F.concat(request_fields.cast(t), statuses)))
    return pairs.groupBy("field", "raw_value", "code").agg(F.count(F.lit(1)).alias("rows"))


def late_event_report(log: DataFrame) -> DataFrame:
    """Rows per (UTC event day, landed day) pair where the two differ."""
    ev = F.date_format(event_date("eventTimestamp"), "yyyy-MM-dd")
    return (
        log.where(F.col("eventTimestamp").isNotNull())
        .select(ev.alias("event_day"), "day")
        .where(F.col("event_day") != F.col("day"))
        .groupBy("event_day", "day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
