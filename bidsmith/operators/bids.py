"""Flatten auction events into the bid table.

An ad request carries its winning bid in top-level fields and the answers of
the other networks in the `bids` array.  The bid table has one row per
distinct bid: the 36 request features followed by six bid columns.

`bid_table` builds both kinds of row from a single scan: each request's
features are computed once, its winner (if any) and its kept losing bids are
put into one array, and one `inline` generates the rows.  For the duplicate
removal, requests are shuffled with their array by their features, so each
request travels once, not once for each bid; equal bids are merged where they land.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsmith.functions.codes import (
    auction_type_code,
    calendar_features,
    connection_type_code,
    device_os_code,
    fill_blank,
    first_category,
    gender_flag,
    inventory_type_code,
    location_type_code,
    parse_age,
    response_status_code,
)
from bidsmith.schema import BID_COLUMNS, BID_TABLE_COLUMNS, REQUEST_FEATURE_COLUMNS

# Winner groups and ad formats (1 display, 2 video, 4 PMN) whose winning bid is a bid-table row.
WINNER_GROUPS = ("RTB", "Non-RTB", "PMN")
WINNER_FORMATS = (1, 2, 4)
# Mediation networks, whose answers in the bids array are not real bids.
MEDIATION_NETWORKS = (628, 629, 630, 631, 632, 633, 634, 635, 689)
# Answers dropped from the losing bids: optimised out or throttled by the exchange.
EXCLUDED_STATUSES = ("BidNetworkOutOptimization", "DemandQpsThrottling")

# Request features that place equal requests together; prices are left out, as 0.0 equals -0.0.
PLACING_COLUMNS = [c for c in REQUEST_FEATURE_COLUMNS if c not in ("clearPrice", "floorPrice")]

# Requests whose bids one task merges, about; a task keeps all their distinct bids in memory.
REQUESTS_PER_TASK = 50_000

WINNER_COLUMNS = ["winnerBidderGroup", "adNetworkId", "winBid", "extractedCampaignId", "creativeId", "seatId"]


def filter_ad_requests(log: DataFrame) -> DataFrame:
    """Ad requests: `eventType` exactly 'AD_REQUEST' and `sdkEvent` false; NULL in either drops the row."""
    return log.where((F.col("eventType") == F.lit("AD_REQUEST")) & (F.col("sdkEvent") == F.lit(False)))


def feature_columns() -> list[Column]:
    """The 36 request features, in bid-table order, as expressions over log columns."""
    cal = calendar_features("eventTimestamp")
    return [
        F.col("GDPRConsent"),
        parse_age("age").alias("ageInt"),
        F.col("adFormat"),
        F.col("dnt").alias("dontTrack"),
        auction_type_code("auctionType").alias("auctionTypeInt"),
        connection_type_code("connectionType").alias("connectionTypeInt"),
        gender_flag("gender").alias("genderBool"),
        inventory_type_code("inventoryType").alias("inventoryTypeInt"),
        fill_blank("city").alias("actualCity"),
        fill_blank("countryCode").alias("actualCountryCode"),
        F.col("clearPrice"),
        F.col("floorPrice"),
        fill_blank("bundleId").alias("actualBundleId"),
        F.col("contentId"),
        F.col("dealId"),
        fill_blank("deviceIDType").alias("actualDeviceIDType"),
        fill_blank("deviceId").alias("actualDeviceId"),
        device_os_code("deviceOs").alias("deviceOsInt"),
        fill_blank("deviceOsVersion").alias("actualDeviceOsVersion"),
        fill_blank("size").alias("actualSize"),
        fill_blank(first_category("storeCategories")).alias("storeCategory"),
        fill_blank("version").alias("sdkVersion"),
        cal["month"].alias("month"),
        cal["dayOfMonth"].alias("dayOfMonth"),
        cal["hour"].alias("hour"),
        cal["minute"].alias("minute"),
        cal["dayofweek"].alias("dayofweek"),
        location_type_code("iabLocationType").alias("locationTypeInt"),
        fill_blank("language").alias("actualLanguage"),
        fill_blank("latitude").alias("actualLatitude"),
        fill_blank("longitude").alias("actualLongitude"),
        fill_blank("osAndVersion").alias("actualOsAndVersion"),
        F.col("publisherId"),
        fill_blank("region").alias("actualRegion"),
        fill_blank("carrier").alias("actualCarrier"),
        F.col("networkInstancePlacementId").alias("placmentId"),
    ]


def request_features(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each ad request as its 36 features plus the winning bid's raw fields (repeats kept).

    `keep` names further log columns to carry along (for example `bids`).
    """
    return filter_ad_requests(log).select(
        *feature_columns(), *[F.col(c) for c in WINNER_COLUMNS], *[F.col(c) for c in keep]
    )


def _is_winner(groups: Sequence[str], formats: Sequence[int]) -> Column:
    return F.col("winnerBidderGroup").isin(list(groups)) & F.col("adFormat").isin(list(formats))


def _winner_bid() -> Column:
    return F.struct(
        fill_blank("extractedCampaignId").alias("actualCampaignId"),
        fill_blank("creativeId").alias("actualCreativeId"),
        fill_blank("seatId").alias("actualSeatId"),
        F.col("adNetworkId").alias("actualNetworkId"),
        F.col("winBid").alias("actualBidPrice"),
        F.lit(0).alias("actualResponseStatus"),
    )


def _kept_bid(b: Column, networks: Sequence[int], statuses: Sequence[str]) -> Column:
    """A bids element is kept when it is present, its network is known and not excluded,
    and its status is present and not excluded (SQL NOT IN: a NULL drops the element)."""
    return (
        b.isNotNull()
        & ~b["networkId"].isin(list(networks))
        & ~b["responseStatus"].isin(list(statuses))
    )


def _loser_bid(b: Column) -> Column:
    return F.struct(
        fill_blank(b["campaignID"]).alias("actualCampaignId"),
        fill_blank(b["creativeID"]).alias("actualCreativeId"),
        fill_blank(b["seatId"]).alias("actualSeatId"),
        b["networkId"].alias("actualNetworkId"),
        b["price"].alias("actualBidPrice"),
        response_status_code(b["responseStatus"]).alias("actualResponseStatus"),
    )


def winning_bids(
    log: DataFrame, groups: Sequence[str] = WINNER_GROUPS, formats: Sequence[int] = WINNER_FORMATS
) -> DataFrame:
    """One bid-table row per filled ad request of a listed winner group and format (repeats kept)."""
    feats = request_features(log)
    return feats.where(_is_winner(groups, formats)).select(
        *REQUEST_FEATURE_COLUMNS, *[_winner_bid()[c].alias(c) for c in BID_COLUMNS]
    )


def bid_elements(log: DataFrame) -> DataFrame:
    """One row per element of each ad request's `bids`, with its 0-based position.

    A request whose array is NULL or empty yields one row of NULL bid fields, so
    requests without answers stay visible.
    """
    req = filter_ad_requests(log).select("sessionId", "eventTimestamp", "publisherId", "bids")
    out = req.select(
        "sessionId", "eventTimestamp", "publisherId", F.posexplode_outer("bids").alias("bid_position", "bid")
    )
    return out.select(
        "sessionId",
        "eventTimestamp",
        "publisherId",
        F.col("bid_position").cast("int").alias("bid_position"),
        *[
            F.col("bid")[f].alias(f)
            for f in (
                "networkId", "price", "responseStatus", "campaignID", "creativeID", "seatId", "rank",
                "networkInstancePlacementId", "advertiserDomain",
            )
        ],
    )


def losing_bids(
    log: DataFrame,
    networks: Sequence[int] = MEDIATION_NETWORKS,
    statuses: Sequence[str] = EXCLUDED_STATUSES,
) -> DataFrame:
    """One bid-table row per kept element of `bids` of every ad request (repeats kept).

    Losers are taken from every request, mediated or unfilled ones included.
    Elements are filtered inside the array before it is unnested, so dropped
    answers never become rows.
    """
    feats = request_features(log, keep=["bids"])
    kept = F.transform(F.filter("bids", lambda b: _kept_bid(b, networks, statuses)), _loser_bid)
    return feats.select(*REQUEST_FEATURE_COLUMNS, F.inline(kept))


def all_bids(winners: DataFrame, losers: DataFrame, distinct: bool = True) -> DataFrame:
    """Winning and losing rows together; by default distinct over all 42 columns."""
    both = winners.select(*BID_TABLE_COLUMNS).unionByName(losers.select(*BID_TABLE_COLUMNS))
    return both.distinct() if distinct else both


def bid_rows(
    log: DataFrame,
    groups: Sequence[str] = WINNER_GROUPS,
    formats: Sequence[int] = WINNER_FORMATS,
    networks: Sequence[int] = MEDIATION_NETWORKS,
    statuses: Sequence[str] = EXCLUDED_STATUSES,
    keep: Sequence[str] = (),
    together: bool = False,
    log_rows: int | None = None,
) -> DataFrame:
    """Winning and losing rows of every ad request from one scan, repeats kept.

    `keep` carries further log columns (such as the record's offset) onto every row.  With
    `together`, requests with equal features are first brought to the same task.  Equal rows
    then lie together too, and can be merged without sending each bid with all its features.
    A large log, whose number of rows is given as `log_rows`, is spread over more tasks.
    """
    feats = request_features(log, keep=["bids", *keep])
    winner = F.when(_is_winner(groups, formats), F.array(_winner_bid())).otherwise(
        F.array().cast(f"array<{_bid_struct_ddl()}>")
    )
    losers = F.transform(
        F.filter(F.coalesce(F.col("bids"), F.array().cast(feats.schema["bids"].dataType)),
                 lambda b: _kept_bid(b, networks, statuses)),
        _loser_bid,
    )
    if together:
        tasks = ceil((log_rows or 0) / REQUESTS_PER_TASK)
        more = [tasks] if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        feats = feats.select(*REQUEST_FEATURE_COLUMNS, *keep, F.concat(winner, losers).alias("_bids")).repartition(*more, *PLACING_COLUMNS)
        return feats.select(*REQUEST_FEATURE_COLUMNS, *keep, F.inline("_bids"))
    return feats.select(*REQUEST_FEATURE_COLUMNS, *keep, F.inline(F.concat(winner, losers)))


def _bid_struct_ddl() -> str:
    return (
        "struct<actualCampaignId:string,actualCreativeId:string,actualSeatId:string,"
        "actualNetworkId:bigint,actualBidPrice:double,actualResponseStatus:int>"
    )


def bid_table(log: DataFrame, distinct: bool = True, **kwargs) -> DataFrame:
    """The 42-column bid table: distinct winning and losing bids of all ad requests."""
    rows = bid_rows(log, together=distinct, **kwargs).select(*BID_TABLE_COLUMNS)
    return rows.distinct() if distinct else rows


def bids_by_network_status(bids: DataFrame) -> DataFrame:
    """Bid count and mean price per (network, response status); NULL status is its own group."""
    return bids.groupBy("actualNetworkId", "actualResponseStatus").agg(
        F.count(F.lit(1)).alias("bids"), F.avg("actualBidPrice").alias("mean_price")
    )
