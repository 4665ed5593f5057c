"""Loading the input tables of a tables folder with the read schema each job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsmith.operators import bids as B
from bidsmith.schema import BID_TABLE_BID_DDL, BID_TABLE_INPUT_COLUMNS, log_read_schema
from bidsmith.sources.log import read_ad_networks, read_auction_log, read_messages, table_path


def auction_log(spark: SparkSession, root: str, columns: list[str] | None = None, bid_ddl: str | None = None) -> DataFrame:
    """The auction log of `root`, reading only `columns` (all when None)."""
    schema = log_read_schema(columns, bid_ddl) if (columns or bid_ddl) else None
    return read_auction_log(spark, table_path(root, "auction_log"), schema=schema)


def bid_input(spark: SparkSession, root: str) -> DataFrame:
    """The log columns (and the six bid fields) that the bid-table build reads."""
    return auction_log(spark, root, BID_TABLE_INPUT_COLUMNS, BID_TABLE_BID_DDL)


def bid_table(spark: SparkSession, root: str) -> DataFrame:
    return B.bid_table(bid_input(spark, root), log_rows=auction_log(spark, root, ["day"]).count())


def ad_networks(spark: SparkSession, root: str) -> DataFrame:
    return read_ad_networks(spark, table_path(root, "ad_networks"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, table_path(root, "auction_messages"))
