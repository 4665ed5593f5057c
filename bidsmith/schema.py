"""Declared schemas of the auction data and of the tables derived from it.

Schemas are declared rather than inferred so that every job reads exactly the
columns and types it expects, and so that a narrower read schema can prune
whole nested fields at the Parquet scan.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType


def _top_level(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL field list, splitting only on top-level commas."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                name, typ = part.split(" ", 1)
                out.append((name.strip("`"), typ.strip()))
            start = i + 1
    return out


def ddl_names(ddl: str) -> list[str]:
    return [n for n, _ in _top_level(ddl)]


@cache
def parse(ddl: str) -> StructType:
    """The StructType of a DDL field list (needs an active Spark session)."""
    return StructType.fromDDL(ddl)

# One element of the `bids` array of an auction event, as landed upstream.
BID_STRUCT_DDL = (
    "struct<advertiserDomain: array<string>, campaignID: string, creativeID: string, seatId: string, "
    "networkId: bigint, price: double, rank: bigint, networkInstancePlacementId: bigint, "
    "responseStatus: string>"
)

# The auction log: 77 event fields in upstream order, then the landing partition (day, hour).
AUCTION_LOG_DDL = (
    "adFormat bigint, GDPRConsent boolean, adNetworkId bigint, adomain array<string>, age string, "
    "auctionType string, audiences array<string>, bidOccurrences bigint, bidResponses bigint, "
    f"bidRequests bigint, bids array<{BID_STRUCT_DDL}>, "
    "billable boolean, brandName string, bundleId string, carrier string, city string, clearPrice double, "
    "connectionType string, contentId bigint, correctModelName string, countryCode string, "
    "creativeId string, dealId string, deviceIDType string, deviceId string, deviceOs string, "
    "deviceOsVersion string, display boolean, distributorId bigint, dnt boolean, environment string, "
    "eventTimestamp bigint, eventType string, extractedCampaignId string, fee double, floorPrice double, "
    "gender string, hbAdaptor string, iABCategories array<string>, iaGross double, iaNet double, "
    "iabLocationType string, isOverriddenEcpmWinningNetwork boolean, isRankOverride boolean, "
    "language string, latitude string, longitude string, mediationGross double, occurrences bigint, "
    "osAndVersion string, publisherGross double, publisherId bigint, publisherNet double, "
    "rtbFloorPrice string, region string, sdkEvent boolean, seatId string, sessionId bigint, "
    "siteUrl string, size string, storeCategories array<string>, table string, tpnId string, "
    "validBidResponses bigint, version string, video boolean, winBid double, winnerBidderGroup string, "
    "winningDemandNetworkRank bigint, winningNetworkEcpmOriginal double, winAudience string, "
    "inventoryType string, networkInstancePlacementId bigint, mediationSessionId bigint, IP string, "
    "userAgent string, sum_offsets bigint, day string, hour int"
)
AUCTION_LOG_COLUMNS = ddl_names(AUCTION_LOG_DDL)

# The fields of a bid that the bid table reads; the rest (advertiserDomain, rank,
# networkInstancePlacementId) are pruned at the scan.
BID_TABLE_BID_DDL = "struct<campaignID: string, creativeID: string, seatId: string, networkId: bigint, price: double, responseStatus: string>"

# Log columns the bid-table build reads.
BID_TABLE_INPUT_COLUMNS = [
    "GDPRConsent", "age", "adFormat", "dnt", "auctionType", "connectionType", "gender", "inventoryType",
    "city", "countryCode", "clearPrice", "floorPrice", "bundleId", "contentId", "dealId", "deviceIDType",
    "deviceId", "deviceOs", "deviceOsVersion", "size", "storeCategories", "version", "eventTimestamp",
    "iabLocationType", "language", "latitude", "longitude", "osAndVersion", "publisherId", "region",
    "carrier", "networkInstancePlacementId", "extractedCampaignId", "creativeId", "seatId", "adNetworkId",
    "winBid", "winnerBidderGroup", "eventType", "sdkEvent", "bids", "day", "hour",
]


def log_read_schema(columns: list[str] | None = None, bid_ddl: str | None = None) -> StructType:
    """The auction-log schema narrowed to `columns`, optionally with a narrower bid struct."""
    fields = _top_level(AUCTION_LOG_DDL)
    if columns is not None:
        wanted = set(columns)
        fields = [f for f in fields if f[0] in wanted]
    ddl = []
    for name, typ in fields:
        if name == "bids" and bid_ddl is not None:
            ddl.append(f"bids array<{bid_ddl}>")
        else:
            ddl.append(f"`{name}` {typ}")
    return parse(", ".join(ddl))


# The bid table: one row per distinct winning or losing bid (42 columns).
BID_TABLE_DDL = (
    "GDPRConsent boolean, ageInt int, adFormat bigint, dontTrack boolean, auctionTypeInt int, "
    "connectionTypeInt int, genderBool boolean, inventoryTypeInt int, actualCity string, "
    "actualCountryCode string, clearPrice double, floorPrice double, actualBundleId string, "
    "contentId bigint, dealId string, actualDeviceIDType string, actualDeviceId string, deviceOsInt int, "
    "actualDeviceOsVersion string, actualSize string, storeCategory string, sdkVersion string, "
    "month int, dayOfMonth int, hour int, minute int, dayofweek int, locationTypeInt int, "
    "actualLanguage string, actualLatitude string, actualLongitude string, actualOsAndVersion string, "
    "publisherId bigint, actualRegion string, actualCarrier string, placmentId bigint, "
    "actualCampaignId string, actualCreativeId string, actualSeatId string, actualNetworkId bigint, "
    "actualBidPrice double, actualResponseStatus int"
)
BID_TABLE_COLUMNS = ddl_names(BID_TABLE_DDL)
REQUEST_FEATURE_COLUMNS = BID_TABLE_COLUMNS[:36]
BID_COLUMNS = BID_TABLE_COLUMNS[36:]

# The directory of demand networks.
AD_NETWORKS_DDL = (
    "networkId bigint, networkName string, bidderGroup string, isMediation boolean, active boolean, "
    "endpoint string, createdAt timestamp"
)

# Raw records of the message topic the log is landed from.
MESSAGES_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)

# One element of `bids` as carried by a message.
MESSAGE_BID_DDL = (
    "struct<networkId: bigint, price: double, responseStatus: string, rank: bigint, campaignID: string, "
    "creativeID: string, seatId: string>"
)

# The JSON fields of one message, in landed order, with their declared types.
MESSAGE_FIELDS_DDL = (
    "eventTimestamp bigint, eventType string, sdkEvent boolean, sessionId bigint, publisherId bigint, "
    "adFormat bigint, winnerBidderGroup string, adNetworkId bigint, winBid double, clearPrice double, "
    "floorPrice double, age string, gender string, auctionType string, connectionType string, "
    "inventoryType string, iabLocationType string, deviceOs string, deviceId string, countryCode string, "
    "city string, bundleId string, size string, storeCategories array<string>, "
    f"networkInstancePlacementId bigint, bids array<{MESSAGE_BID_DDL}>"
)
MESSAGE_FIELDS = ddl_names(MESSAGE_FIELDS_DDL)

# The landed table: message fields, landing partition, and the record's position in the topic.
LANDED_DDL = MESSAGE_FIELDS_DDL + ", day string, hour int, topic string, partition int, offset bigint"
LANDED_COLUMNS = ddl_names(LANDED_DDL)
