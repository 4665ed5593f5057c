"""How bids and prices change from day to day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsmith.functions.codes import event_date
from bidsmith.operators.bids import WINNER_FORMATS, WINNER_GROUPS, filter_ad_requests
from bidsmith.operators.encoding import ENCODED_COLUMNS, category_pairs
from bidsmith.operators.util import rows_before


def feature_drift(daily_bids: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS, days: int = 14) -> DataFrame:
    """How far each categorical column's values on a day have moved from those of the `days` days before.

    `drift` is the total variation distance between the two distributions.  Values are
    counted once per day; the counts, not the rows, are then added to the windows they
    belong to.  Days without rows, or whose window has none, are left out.
    """
    counts = category_pairs(daily_bids, columns, ["day"]).groupBy("column", "value", "day").agg(F.count("*").alias("n"))
    # One row a day; every bid row has one value in each column.
    landed = daily_bids.groupBy("day").agg(F.count("*").alias("n"))

    def windows(df: DataFrame, *keys: str) -> DataFrame:
        """Sums of `n` on the day itself and over the days before it."""
        later = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(days)), lambda k: F.date_add(F.to_date("day"), k).cast("string")))
        sent = df.select(*keys, "n", later.alias("after", "served"))
        return sent.groupBy(*keys, "served").agg(F.sum(F.when(F.col("after") == 0, F.col("n")).otherwise(0)).alias("own"),
                                                 F.sum(F.when(F.col("after") > 0, F.col("n")).otherwise(0)).alias("before"))

    totals = windows(landed).where("own > 0 AND before > 0").toDF("served", "rows", "window_rows")
    found = windows(counts, "column", "value").join(F.broadcast(totals), "served")
    apart = F.abs(F.col("own") / F.col("rows") - F.col("before") / F.col("window_rows"))
    return found.groupBy("column", F.col("served").alias("day")).agg(
        F.first("rows").alias("rows"), F.first("window_rows").alias("window_rows"), F.least(F.sum(apart) / 2, F.lit(1.0)).alias("drift"),
        F.sum(F.when(F.col("before") == 0, F.col("own")).otherwise(0)).alias("unseen_rows"))


def network_price_drift(log: DataFrame) -> DataFrame:
    """Exact median winning price per network and event day, and its change from the calendar day before.

    Equal prices are counted first.  The middle ones are then found by distributed running
    sums, so a network with most of the wins is no burden to a single task.
    """
    wins = filter_ad_requests(log).where(F.col("winnerBidderGroup").isin(*WINNER_GROUPS) & F.col("adFormat").isin(*WINNER_FORMATS))
    wins = wins.where(F.col("winBid").isNotNull() & ~F.isnan("winBid") & F.col("eventTimestamp").isNotNull())
    prices = wins.groupBy("adNetworkId", event_date("eventTimestamp").alias("day"), "winBid").agg(F.count("*").alias("n"))
    group = F.concat_ws(" ", "day", F.coalesce(F.col("adNetworkId").cast("string"), F.lit("none")))
    ranked = rows_before(prices.withColumn("group", group), "group", [F.col("winBid")], weight="n")
    totals = prices.groupBy(group.alias("group")).agg(F.sum("n").alias("wins"))
    low, high = F.floor((F.col("wins") - 1) / 2), F.floor(F.col("wins") / 2)

    def holds(place):
        return (F.col("before") <= place) & (place < F.col("before") + F.col("n"))

    middle = ranked.join(totals, "group").where(holds(low) | holds(high))
    medians = middle.groupBy("adNetworkId", "day").agg(F.first("wins").alias("wins"), F.avg("winBid").alias("median_price"))
    earlier = Window.partitionBy("adNetworkId").orderBy("day")
    previous = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("median_price").over(earlier))
    return medians.withColumn("previous_median", previous).withColumn("change", F.col("median_price") - F.col("previous_median"))


def floor_price_effect(log: DataFrame, width: float = 0.5) -> DataFrame:
    """Fill rate and mean clearing price per publisher and band of floor prices `width` wide."""
    floor = F.nanvl("floorPrice", F.lit(None).cast("double"))
    band = F.floor(floor / width)
    # Division can round across a band's edge.
    band = band + (floor >= (band + 1) * width).cast("int") - (floor < band * width).cast("int")
    filled = F.col("winnerBidderGroup").isNotNull()
    sums = filter_ad_requests(log).groupBy("publisherId", (band * width).alias("floor_from")).agg(
        F.count("*").alias("requests"), F.count_if(filled).alias("filled"),
        F.avg(F.when(filled, F.nanvl("clearPrice", F.lit(None).cast("double")))).alias("mean_clear_price"))
    return sums.select("publisherId", "floor_from", "requests", "filled", (F.col("filled") / F.col("requests")).alias("fill_rate"), "mean_clear_price")
