"""Category vocabularies and one-hot encoding of the bid table.

A vocabulary numbers the distinct values of each encoded column from 0 by
falling frequency, ties in ascending text order.  It is computed as one
aggregate over the unpivoted (column, value) pairs, which is combined
map-side, then ranked with distributed prefix sums, so a column with a
billion distinct values never sits in one task.  The vocabulary stays a
DataFrame; encoding joins it back, the most frequent values by a broadcast of
bounded size.  The rest are looked up for whole blocks of rows, which travel packed
and once, however many columns have rare values.  NULL, '' in `dealId`, and values absent from the vocabulary take
the last position `k`, so every vector has exactly one 1.0 at width `k + 1`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bidsmith.operators.packing import packed, tables, unpacked
from bidsmith.operators.util import rows_before
from bidsmith.session import job_dir, stored

# Encoded bid-table columns and the prefix of their one-hot vector, in output order.
ENCODED_COLUMNS = [
    ("ageInt", "ageInt"),
    ("adFormat", "adFormat"),
    ("auctionTypeInt", "auctionTypeInt"),
    ("connectionTypeInt", "connectionTypeInt"),
    ("inventoryTypeInt", "inventoryTypeInt"),
    ("actualCity", "city"),
    ("actualCountryCode", "countryCode"),
    ("actualBundleId", "bundleId"),
    ("contentId", "contentId"),
    ("dealId", "dealId"),
    ("actualDeviceIDType", "deviceIDType"),
    ("actualDeviceId", "deviceId"),
    ("deviceOsInt", "deviceOsInt"),
    ("actualDeviceOsVersion", "deviceOsVersion"),
    ("actualSize", "size"),
    ("storeCategory", "storeCategory"),
    ("sdkVersion", "sdkVersion"),
    ("month", "month"),
    ("dayOfMonth", "dayOfMonth"),
    ("hour", "hour"),
    ("minute", "minute"),
    ("dayofweek", "dayofweek"),
    ("locationTypeInt", "locationTypeInt"),
    ("actualLanguage", "language"),
    ("actualLatitude", "latitude"),
    ("actualLongitude", "longitude"),
    ("actualOsAndVersion", "osAndVersion"),
    ("publisherId", "publisherId"),
    ("actualRegion", "region"),
    ("actualCarrier", "carrier"),
    ("placmentId", "placmentId"),
    ("actualCampaignId", "actualCampaignId"),
    ("actualCreativeId", "actualCreativeId"),
    ("actualSeatId", "actualSeatId"),
    ("actualNetworkId", "actualNetworkId"),
]
PREFIX = dict(ENCODED_COLUMNS)
SOURCE = {p: c for c, p in ENCODED_COLUMNS}
# Columns copied unencoded next to the vectors.
PASSTHROUGH_COLUMNS = ["GDPRConsent", "dontTrack", "genderBool", "clearPrice", "floorPrice", "actualBidPrice",
                       "actualResponseStatus"]
# Columns whose empty string counts as missing for encoding.
BLANK_AS_NULL = ("dealId",)
# The most frequent values of each column, broadcast to every task; rarer ones are joined by shuffling.
COMMON_VALUES = 10_000
# Rows whose rare values are looked up together, about.
BLOCK_ROWS = 50_000


def category_value(column: str) -> Column:
    """The text a column's value is indexed by: integers in decimal; NULL (and '' where blank means missing) as NULL."""
    v = F.col(column).cast("string")
    if column in BLANK_AS_NULL:
        v = F.nullif(v, F.lit(""))
    return v


def category_pairs(df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS,
                   extra: Sequence[str] = ()) -> DataFrame:
    """One (column prefix, value) row per encoded cell, NULL values included, with `extra` columns carried."""
    pairs = F.array(*[F.struct(F.lit(p).alias("column"), category_value(c).alias("value")) for c, p in columns])
    return df.select(*extra, F.inline(pairs))


def category_vocabulary(df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS,
                        max_categories: int | None = None) -> DataFrame:
    """(column, value, frequency, index): every non-NULL value with its bid-row count and position.

    With `max_categories`, only positions below it are kept; the rest share the
    unseen position.
    """
    freq = (
        category_pairs(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    ranked = rows_before(freq, "column", [F.col("frequency").desc(), F.col("value").asc()])
    vocab = ranked.select("column", "value", "frequency", F.col("before").cast("int").alias("index"))
    if max_categories is not None:
        vocab = vocab.where(F.col("index") < F.lit(max_categories))
    return vocab


def vocabulary_sizes(vocab: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS) -> dict[str, int]:
    """Number of entries of each column's vocabulary (0 for a column without values)."""
    got = {r["column"]: r["k"] for r in vocab.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    return {p: int(got.get(p, 0)) for _, p in columns}


def distinct_value_counts(df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS) -> DataFrame:
    """(column, distinct_values, width): exact distinct non-NULL values and one-hot width per column."""
    distinct = category_pairs(df, columns).where(F.col("value").isNotNull()).select("column", "value").distinct()
    counts = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(p,) for _, p in columns], "column string")
    return (
        names.join(counts, "column", "left")
        .select("column", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))
        .withColumn("width", F.col("distinct_values") + 1)
    )


def approx_distinct_value_counts(df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS,
                                 rsd: float = 0.01) -> DataFrame:
    """(column, distinct_estimate, rows): HyperLogLog++ estimates of distinct values per column.

    The cells are unpivoted and each column keeps one sketch, merged map-side, so
    no value set is ever materialised.
    """
    pairs = category_pairs(df, columns)
    # Every bid row gives one pair per column, NULL included, so the pair count is the row count.
    return pairs.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def unseen_values(split_df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS) -> DataFrame:
    """Per column: test rows, test rows whose value never occurs in train rows, and test rows with NULL.

    One aggregate over (column, value) counts both sides, so no join is needed.
    """
    pairs = category_pairs(split_df, columns, extra=["split"])
    is_test = F.col("split") == F.lit("test")
    per_value = pairs.groupBy("column", "value").agg(
        F.count(F.when(F.col("split") == F.lit("train"), F.lit(1))).alias("train_rows"),
        F.count(F.when(is_test, F.lit(1))).alias("test_rows"),
    )
    return per_value.groupBy("column").agg(
        F.sum("test_rows").alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (F.col("train_rows") == 0), F.col("test_rows"))),
                   F.lit(0)).alias("unseen_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("test_rows"))), F.lit(0)).alias("null_rows"),
    )


def index_columns(df: DataFrame, vocab: DataFrame, sizes: dict[str, int],
                  columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS, common: int = COMMON_VALUES,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """`keep` (all columns by default) and `<prefix>__idx` (vocabulary position, `k` for NULL or unseen) for every encoded column.

    Positions rise as values get rarer.  Those below `common` of all columns fit in one
    broadcast table, which every column's join shares; rarer values are looked up in blocks.
    """
    keep = df.columns if keep is None else list(keep)
    out = df
    usual = F.broadcast(vocab.where(F.col("index") < common).select(
        F.concat_ws("=", "column", "value").alias("_key"), F.col("index").alias("_index")).coalesce(1))
    for c, p in columns:
        named = F.when(category_value(c).isNotNull(), F.concat_ws("=", F.lit(p), category_value(c)))
        out = out.join(usual.alias(f"{p}__u"), named == F.col(f"{p}__u._key"), "left")
    # One projection names all positions, and the values that are still sought.
    rare = [(c, p) for c, p in columns if sizes[p] > common]
    out = out.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"{p}__u._index").alias(f"{p}__i") for _, p in columns],
                     *[F.when(F.col(f"{p}__u._index").isNull(), category_value(c)).alias(f"{p}__s") for c, p in rare])
    if rare:
        out = _with_rare_positions(out, vocab.where(F.col("index") >= common), [p for _, p in rare])
    return out.select(*[F.col(f"`{c}`") for c in keep],
                      *[F.coalesce(F.col(f"{p}__i"), F.lit(sizes[p])).cast("int").alias(f"{p}__idx") for _, p in columns])


def _with_rare_positions(rows: DataFrame, vocab: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Fill `<prefix>__i` where `<prefix>__s` holds a value of the vocabulary, and drop the latter.

    Each block of rows asks once for every distinct value in it.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for held in tables(batches, BLOCK_ROWS):
            sought = [(p, v) for p in prefixes for v in held.column(f"{p}__s").unique().drop_null().to_pylist()]
            n = len(sought) + 1
            yield pa.record_batch({
                "block": pa.array([number] * n, pa.int64()), "column": pa.array([*(p for p, _ in sought), None], pa.string()),
                "value": pa.array([*(v for _, v in sought), None], pa.string()),
                "rows": pa.array([None] * (n - 1) + [packed(held)], pa.binary())})
            number += 1

    def fill(held: pa.Table, found: pa.Table) -> pa.Table:
        table = unpacked(held.column("rows"))
        for p in prefixes:
            own = found.filter(pc.equal(found.column("_column"), p)).combine_chunks()
            at = pc.index_in(table.column(f"{p}__s"), value_set=own.column("_value").combine_chunks())
            place = table.schema.get_field_index(f"{p}__i")
            table = table.set_column(place, f"{p}__i", pc.coalesce(table.column(place), own.column("_index").take(at)))
        return table.select(filled.names)

    # Block numbers depend on where a row lies, so they are written down before use.
    blocks = stored(rows.mapInArrow(gather, "block long, column string, value string, rows binary"), "blocks")
    found = blocks.where("rows IS NULL").select("block", "column", "value").join(vocab.select("column", "value", "index"), ["column", "value"])
    filled = rows.drop(*[f"{p}__s" for p in prefixes]).schema
    return blocks.where("rows IS NOT NULL").select("block", "rows").groupBy("block").cogroup(
        found.toDF(*[f"_{c}" for c in found.columns]).groupBy("_block")).applyInArrow(fill, filled)


def one_hot_vector(position: Column, width: int) -> Column:
    """A sparse vector with a single 1.0, laid out as the vector type stores it."""
    return F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.array(position).alias("indices"),
                    F.array(F.lit(1.0)).alias("values"))


class CategoryEncoder:
    """Fitted vocabularies of the encoded columns: fit once, encode any bid rows later."""

    def __init__(self, vocab: DataFrame, sizes: dict[str, int],
                 columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS):
        self.vocab = vocab
        self.sizes = sizes
        self.columns = list(columns)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS,
            max_categories: int | None = None) -> CategoryEncoder:
        vocab = category_vocabulary(df, columns, max_categories).checkpoint(eager=True)
        return cls(vocab, vocabulary_sizes(vocab, columns), columns)

    def write(self, df: DataFrame, path: str, keep: Sequence[str] = PASSTHROUGH_COLUMNS, split_by: str | None = None,
              shuffle: int | None = None) -> DataFrame:
        """Write `keep` and one vector `<prefix>_oneHotEncoded` per encoded column as Parquet, and read them back.

        Vectors are written in the layout of the vector type and declared as such on reading, so no
        metadata grows with the vocabulary.  `split_by` names a column that partitions the table;
        `shuffle` is the seed of a random order of its rows.
        """
        rows = index_columns(df, self.vocab, self.sizes, self.columns, keep=keep)
        if shuffle is not None:
            rows = rows.withColumn("_order", F.rand(shuffle)).repartition("_order").sortWithinPartitions("_order").drop("_order")
        rows = rows.select(*keep, *[
            one_hot_vector(F.col(f"{p}__idx"), self.sizes[p] + 1).alias(f"{p}_oneHotEncoded") for _, p in self.columns])
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(split_by) if split_by else writer).parquet(path)
        fields = [df.schema[c] for c in keep] + [StructField(f"{p}_oneHotEncoded", VectorUDT()) for _, p in self.columns]
        return df.sparkSession.read.schema(StructType(fields)).parquet(path).select(*[f.name for f in fields])

    def transform(self, df: DataFrame, keep: Sequence[str] = PASSTHROUGH_COLUMNS) -> DataFrame:
        """The encoded rows as a stored table of their own."""
        return self.write(df, f"{job_dir(df.sparkSession, 'encoded', unique=True)}/rows", keep)

    @property
    def width(self) -> int:
        return sum(self.sizes[p] + 1 for _, p in self.columns)

    def save(self, path: str) -> None:
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark, path: str, columns: Sequence[tuple[str, str]] = ENCODED_COLUMNS) -> CategoryEncoder:
        vocab = spark.read.parquet(f"{path}/vocabulary")
        return cls(vocab, vocabulary_sizes(vocab, columns), columns)
