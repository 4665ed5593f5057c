"""Benchmark passages in documents: a prefix-filtered join on rare shingles, then exact comparison.

Every benchmark text is cut into windows of consecutive words.  A document that
contains a window contains each of its shingles, so it is enough to look for one:
the shingle that is rarest in the documents.  Its place in the document fixes where
the window would begin and end, and the words there are compared one by one.
Everything up to that comparison runs in one generated loop over a document's words.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.session import shared_dir

WINDOW = 10
SHINGLE = 3
# Windows that one broadcast table may hold; more are looked for in further passes.
BROADCAST_WINDOWS = 100_000

_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Lower-cased words (runs of digits, letters a-z and all non-ASCII characters); none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def _shingle(words: Column, at: Column | int, length: int) -> Column:
    return F.xxhash64(*(F.get(words, at + F.lit(i)) for i in range(length)))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows as `sought` (their words), with the ids of the items that hold them.

    An item of fewer words than `window`, but not none, is one window.
    """
    rows = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    rows = rows.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    rows = rows.select("item", "words", F.explode(starts).alias("start"))
    return rows.groupBy(F.slice("words", F.col("start"), window).alias("sought")).agg(
        F.collect_set("item").alias("items"))


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Per row of `docs`: `id`, `mark` (a hash of the text), `n_words`, `n_hit` and the sorted `items`.

    A word is hit if it lies in any occurrence of any window.  Null and empty texts
    have no words and no hits.  Rows that repeat id and text give equal results, one
    per row.  Items without an id hit words but are not listed.  Without any items
    nothing is hit.
    """
    shared_dir(docs.sparkSession)
    windows = item_windows(items, item_id_col, item_text_col, window).checkpoint()
    n_windows, shortest = windows.agg(F.count("*"), F.min(F.size("sought"))).first()
    # Shingles may not be longer than the shortest window.
    length = min(SHINGLE, shortest or SHINGLE)
    text = F.col(text_col).cast("string")
    # An empty word closes every document; it carries the word count through the join.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"),
                        F.concat(words_of(text), F.array(F.lit(""))).alias("words"))
    # No array is empty here; the outer form spares a filter that would split every text a second time.
    positions = texts.select("id", "mark", "words", F.posexplode_outer("words").alias("at", "_word"))
    positions = positions.select("id", "mark", "words", "at", _shingle(F.col("words"), F.col("at"), length).alias("key"))
    closing = docs.sparkSession.range(1).select(
        F.xxhash64(F.lit("")).alias("key"), F.lit(0).alias("offset"), F.array(F.lit("")).alias("sought"),
        F.array().cast("array<string>").alias("items"))

    def found(rare: DataFrame) -> DataFrame:
        """Occurrences of the windows in `rare`, which lists one shingle of each."""
        begin = F.col("at") - F.col("offset")
        inside = (begin >= 0) & (begin + F.size("sought") <= F.size("words"))
        exact = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("sought")) == F.col("sought")
        is_closing = F.get("sought", F.lit(0)) == ""
        stop = begin + F.when(is_closing, 0).otherwise(F.size("sought"))
        return positions.join(F.broadcast(rare), "key").where(inside & exact).select(
            "id", "mark", begin.alias("start"), stop.alias("stop"), "items", is_closing.alias("closing"))

    hits = [found(closing)] if not n_windows else []
    blocks = ceil(n_windows / BROADCAST_WINDOWS)
    for k in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("sought"), F.lit(blocks)) == k)
        offsets = F.sequence(F.lit(0), F.size("sought") - length)
        shingles = part.select("sought", "items", F.explode(offsets).alias("offset"))
        shingles = shingles.withColumn("key", _shingle(F.col("sought"), F.col("offset"), length))
        counts = positions.select("key").join(F.broadcast(shingles.select("key").distinct()), "key")
        counts = counts.groupBy("key").count()
        # A window with a shingle that no document has cannot occur.
        rare = shingles.join(F.broadcast(counts), "key", "left").groupBy("sought").agg(
            F.first("items").alias("items"),
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key", "offset")).alias("rarest"))
        rare = rare.where("rarest.n > 0").select("rarest.key", "rarest.offset", "sought", "items")
        hits.append(found(rare if k else rare.union(closing)))

    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    per_doc = reduce(DataFrame.union, hits).groupBy("id", "mark").agg(
        F.max("stop").cast("long").alias("n_words"), spans.alias("spans"), F.count_if("closing").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda done, x: F.struct(
            (done.hit + F.greatest(F.lit(0), x.stop - F.greatest(x.start, done.reach))).alias("hit"),
            F.greatest(done.reach, x.stop).alias("reach")),
        lambda done: done.hit.cast("long"))
    return per_doc.select("id", "mark", "n_words", covered.alias("n_hit"), "items",
                          F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row")).drop("_row")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items it holds."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
