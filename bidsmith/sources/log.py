"""Readers for the auction log, the network directory and the raw message topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidsmith.schema import AD_NETWORKS_DDL, AUCTION_LOG_DDL, MESSAGES_DDL


def table_path(root: str, name: str) -> str:
    """Location of a named table under a tables folder (`<root>/<name>.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_auction_log(
    spark: SparkSession,
    path: str,
    paths: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the auction log under a declared schema.

    `path` is either one Parquet table or the root of a `day=/hour=` partitioned
    layout; `paths` optionally names several partition folders under that root.
    The schema may be a narrowed one (see `schema.log_read_schema`) so that unread
    columns and nested bid fields never leave the files.
    """
    reader = spark.read.schema(schema or AUCTION_LOG_DDL)
    if paths:
        return reader.option("basePath", path).parquet(*paths)
    return reader.parquet(path)


def days_before(as_of: dt.date | str, days: int = 1) -> list[str]:
    """The `days` UTC dates before `as_of` (exclusive), oldest first, as `YYYY-MM-DD`."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return [(as_of - dt.timedelta(days=d)).isoformat() for d in range(days, 0, -1)]


def scan_last_days(log: DataFrame, as_of: dt.date | str, days: int = 1) -> DataFrame:
    """Keep the log rows landed on the `days` days before `as_of`.

    The predicate is on the landing partition column only, so a partitioned
    layout prunes whole folders and a single file skips row groups by their
    statistics; a day with no data simply contributes no rows.
    """
    return log.where(F.col("day").isin(days_before(as_of, days)))


def read_ad_networks(spark: SparkSession, path: str) -> DataFrame:
    """The directory of demand networks (small, fixed size)."""
    return spark.read.schema(AD_NETWORKS_DDL).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw message-topic records (key, value, topic, partition, offset, timestamp) as a batch."""
    return spark.read.schema(MESSAGES_DDL).parquet(path)


def read_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Raw message-topic records as a stream of the Parquet files arriving in `folder`.

    `file_glob` restricts the files taken.  A broker source (`format("kafka")`)
    yields the same columns and can be used in its place; the landing logic only
    relies on the record layout.
    """
    reader = spark.readStream.schema(MESSAGES_DDL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
