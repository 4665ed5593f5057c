"""Landing raw auction messages into the day- and hour-partitioned log.

Each record of the topic is validated in the JVM: a NULL value, text that is
not one JSON object, a missing event time, or a field holding a JSON value of
another type than declared sends it to quarantine with its reason; every
other record becomes one landed row.  Each micro-batch owns the partition
(day, hour, batch) of the hours it touches.  A batch that is run again after a
failure replaces just these, so nothing lands twice, and landing never reads
what has landed before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.schema import LANDED_COLUMNS, LANDED_DDL, MESSAGE_FIELDS_DDL, _top_level, ddl_names
from bidsmith.session import path_exists, shared_dir

KEY = ["topic", "partition", "offset"]
QUARANTINE_DDL = "topic string, partition int, offset bigint, reason string, value binary, day string, hour int"
PARTS = ["day", "hour", "batch"]
# Batch of records that are landed by hand and were missing before.
BY_HAND = -1
REASONS = ["null_value", "not_json", "missing_event_time", "wrong_type", "ok"]
NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
# JSON types that each declared type accepts; arrays are looked at element by element.
JSON_TYPES = {"bigint": NUMBER, "double": NUMBER, "boolean": "^BOOLEAN$", "string": "^STRING$"}


def _json_type(variant: Column, path: str) -> Column:
    """Type of the JSON value at a path: 'VOID' for a JSON null, NULL for an absent one."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def _wrong(variant: Column, path: str, declared: str) -> Column:
    """True where the value at a path is neither absent nor null and has another type than declared."""
    kind = _json_type(variant, path)
    given = kind.isNotNull() & (kind != "VOID")
    if not declared.startswith("array<"):
        return given & ~kind.rlike(JSON_TYPES[declared])
    element = declared[len("array<"):-1]
    if element.startswith("struct<"):
        fields = [tuple(f.split(":", 1)) for f in element[len("struct<"):-1].split(",")]

        def bad(item: Column) -> Column:
            found = ~_json_type(item, "$").rlike("^(VOID|OBJECT.*)$")
            for name, kind in fields:
                found = found | _wrong(item, f"$.{name.strip()}", kind.strip())
            return found
    else:
        def bad(item: Column) -> Column:
            return _wrong(item, "$", element)
    items = F.try_variant_get(variant, path, "array<variant>")
    return given & (~kind.startswith("ARRAY") | F.coalesce(F.exists(items, bad), F.lit(False)))


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Columns that are computed a single time, however often later steps use them.

    The optimiser copies expressions of a projection into the steps that use them, but not
    those of a generator.
    """
    made = F.explode_outer(F.array(F.struct(*columns))).alias("_made")
    return df.select("*", made).select(*df.columns, "_made.*")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with `reason` (first failed check, or 'ok') and the typed fields of valid ones.

    Types are those of the parsed JSON values, so the spelling of keys and the length of
    texts do not matter, and fields that are not declared may hold anything.  A number that
    its declared type cannot hold, such as 1.5 for a bigint, counts as a wrong type.
    """
    schema = MESSAGE_FIELDS_DDL + ", _corrupt string"
    text = F.col("value").cast("string")
    # Parsers ignore what follows a complete value.  With a hash of the text as a second
    # element, only a text that is exactly one value leaves that hash in its place.
    mark = F.xxhash64("value")
    parsed = _once(messages.select("*", text.alias("_text"), mark.alias("_mark")),
                   F.when(F.is_valid_utf8("_text"), F.try_parse_json(
                       F.concat(F.lit("["), "_text", F.lit(","), "_mark", F.lit("]")))).alias("_pair"))
    parsed = _once(parsed, F.from_json("_text", schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}).alias("_j"),
                   F.when(F.try_variant_get("_pair", "$[1]", "bigint") == F.col("_mark"),
                          F.try_variant_get("_pair", "$[0]", "variant")).alias("_v"))
    v = F.col("_v")
    wrong = F.col("_j._corrupt").isNotNull()
    for name, declared in _top_level(MESSAGE_FIELDS_DDL):
        wrong = wrong | F.coalesce(_wrong(v, f"$.{name}", declared), F.lit(False))
    event_time = _json_type(v, "$.eventTimestamp")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_json"))
        .when(event_time.isNull() | (event_time == "VOID"), F.lit("missing_event_time"))
        .when(wrong, F.lit("wrong_type"))
        .otherwise(F.lit("ok"))
    )
    micros = F.unix_micros(F.col("timestamp"))
    day = F.date_format(F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")), "yyyy-MM-dd")
    hour = F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return _once(parsed, reason.alias("reason")).select(
        "reason",
        *[F.col(f"_j.{c}").alias(c) for c in ddl_names(MESSAGE_FIELDS_DDL)],
        day.alias("day"), hour.alias("hour"), "topic", "partition", "offset", "value", "timestamp",
    )


def landed_rows(parsed: DataFrame, *more: str) -> DataFrame:
    return parsed.where(F.col("reason") == "ok").select(*LANDED_COLUMNS, *more)


def quarantine_rows(parsed: DataFrame, *more: str) -> DataFrame:
    return parsed.where(F.col("reason") != "ok").select(*KEY, "reason", "value", "day", "hour", *more)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table under its declared schema (partition values stay text and int)."""
    return spark.read.schema(LANDED_DDL).parquet(path)


def _write(rows: DataFrame, path: str) -> None:
    # One task for each hour, or several for a large one, instead of a file per hour from every task.
    rows = rows.hint("rebalance", "day", "hour")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(path)


def land_batch(spark: SparkSession, messages: DataFrame, landed_path: str, quarantine_path: str, batch: int = 0) -> None:
    """Validate one batch of messages and write its landed and quarantined rows over an earlier run of the same batch."""
    shared_dir(spark)
    parsed = parse_messages(messages).withColumn("batch", F.lit(batch).cast("long")).checkpoint(eager=True)
    _write(landed_rows(parsed, "batch"), landed_path)
    _write(quarantine_rows(parsed, "batch"), quarantine_path)


def start_landing(spark: SparkSession, stream: DataFrame, landed_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True):
    """Start the landing stream, or resume it where `checkpoint` says it stopped."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch: land_batch(spark, df, landed_path, quarantine_path, batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def replay_range(spark: SparkSession, messages: DataFrame, partition: int, first: int, last: int,
                 landed_path: str, quarantine_path: str) -> None:
    """Land the records of one topic partition within [first, last] again, in place of their earlier landings.

    A record's broker time never changes, so only the hours of these records are read and
    rewritten.  Rows keep the batch they first came with.
    """
    shared_dir(spark)
    chosen = (F.col("partition") == partition) & F.col("offset").between(first, last)
    parsed = parse_messages(messages.where(chosen)).checkpoint(eager=True)
    hours = F.broadcast(parsed.select("day", "hour").distinct())
    tables = {landed_path: (LANDED_DDL, landed_rows), quarantine_path: (QUARANTINE_DDL, quarantine_rows)}
    # A table that has never had a row has no partitions to read.
    old = {path: spark.read.schema(f"{ddl}, batch bigint").parquet(path).join(hours, ["day", "hour"], "left_semi").checkpoint(eager=True)
           for path, (ddl, _) in tables.items() if path_exists(spark, f"{path}/*=*")}
    came = [rows.where(chosen).select(*KEY, "batch") for rows in old.values()]
    came = reduce(DataFrame.union, came, spark.createDataFrame([], "topic string, partition int, offset bigint, batch bigint"))
    parsed = parsed.join(came, KEY, "left").withColumn("batch", F.coalesce("batch", F.lit(BY_HAND).cast("long"))).checkpoint(eager=True)
    for path, (_, pick) in tables.items():
        new = pick(parsed, "batch")
        if path in old:
            new = old[path].where(~chosen).select(new.columns).unionByName(new)
            left = old[path].select(*PARTS).distinct().join(new.select(*PARTS), PARTS, "left_anti").collect()
            # Records that changed sides can leave a partition without rows.
            for day, hour, batch in left:
                new.limit(0).drop(*PARTS).write.mode("overwrite").parquet(f"{path}/day={day}/hour={hour}/batch={batch}")
        _write(new, path)
