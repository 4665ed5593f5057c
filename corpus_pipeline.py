"""The training corpus in five steps, each written as Parquet and read again by the next.

Documents without a recognisable language go first, then all but one of each group of
near copies, then those that hold benchmark passages.  What is left has its personal
data replaced, and is cut into pieces of the tokenizer's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.llm import decontaminate, language_id, personal_data, pieces, simhash
from bidsmith.session import job_dir


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: texts that are null or hold no letter."""
    found = language_id.identify_language(docs, F.lit(True))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component: the smallest id, and of its texts the smallest hash.

    Ids may repeat or be null, so a document is told by its id and text together.
    """
    found = simhash.near_duplicates(docs, marked=True).groupBy("root", "id", "mark").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("id").isNull().alias("bare"), "id", "mark", "rows")).alias("first")
    keep = found.groupBy("root").agg(first).select(F.col("first.id").alias("_id"), "first.mark", "first.rows")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_hash() == F.col("mark"))
    kept = docs.join(keep.where("rows = 1"), same, "left_semi")
    # Rows that repeat both id and text are rare: only they are compared whole.
    again = docs.join(keep.where("rows > 1"), same, "left_semi")
    return kept.unionByName(again.dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hits = hits.where("n_hit > 0").select(F.col("id").alias("_id"), "mark").distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_hash() == F.col("mark")), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by surrogates, and count their characters again."""
    found = personal_data.replace_personal_data(docs, key="bidsmith")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document, ready for training."""
    return pieces.encode_texts(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_copies),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = job_dir(spark, "corpus", unique=True)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
