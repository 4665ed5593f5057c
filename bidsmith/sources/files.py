"""File sinks and sources for the bid table and the encoded hand-off.

CSV is written RFC-4180 style (double quotes escaped by doubling, no trimming
of white space), so strings with commas, quotes or line breaks survive a round
trip.  Vector columns, which CSV cannot hold, are written as JSON text of
their (type, size, indices, values) layout and restored on reading.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# JSON layout of an ML vector: type 0 sparse (size, indices, values), 1 dense (values).
VECTOR_JSON_DDL = "type tinyint, size int, indices array<int>, values array<double>"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite `path` with gzipped comma-separated text and a header row (one file per task unless `single_file`)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS, compression="gzip").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a CSV folder written by `write_csv`; only an empty field is NULL."""
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite `path` with Parquet files; vectors keep their sparse layout."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _vector_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, VectorUDT)]


def write_vectors_csv(df: DataFrame, path: str) -> None:
    """CSV where each vector column holds JSON text of its size, positions and values."""
    vec = set(_vector_fields(df.schema))
    cols = [F.to_json(F.struct(F.col(c).alias("v"))).alias(c) if c in vec else F.col(c) for c in df.columns]
    write_csv(df.select(*cols), path)


def read_vectors_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_vectors_csv` output back under `schema`, restoring the vector columns."""
    vec = set(_vector_fields(schema))
    text_schema = StructType([StructField(f.name, StringType() if f.name in vec else f.dataType, True)
                              for f in schema.fields])
    raw = read_csv(spark, path, text_schema)
    vector_struct = StructType([StructField("v", VectorUDT(), True)])
    cols = []
    for f in schema.fields:
        if f.name in vec:
            parsed = F.from_json(F.col(f.name), vector_struct)["v"]
            cols.append(parsed.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)
