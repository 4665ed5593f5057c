"""Hard negatives for contrastive training: rows of another label that score just below a positive.

The search is exact.  Vectors are cut in two halves, each with a codebook of its own, and a
pair of centroids names a cell.  The product with a centroid, plus the anchor's length
times the centroid's radius, bounds the half score of every vector of that centroid.  An
anchor walks the cells with a heap by falling sum of both bounds.  The best scores among a
bounded sample of rows tell it where to stop: cells whose bound is lower cannot hold
anything better.  The cells met so far then hold the whole window it looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsmith.session import shared_dir

POSITIVES = 5
NEGATIVES = 3
# Negatives score between these shares (in percent) of the positive's score.
LOWEST, HIGHEST = 50, 95
# Rows that the codebooks are fitted on and that first scores are taken from, at most.
SAMPLE = 10_000
# Vectors for each centroid of a half, about, and the most centroids.
PER_CENTROID, CENTROIDS = 1_000, 128
# Neighbouring cells are stored together, about this many rows to a part.
PART_ROWS = 32_768


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Codebook:
    """Centroids of one half of the vectors, and the largest distance of a vector from its own."""

    def __init__(self, x: np.ndarray, size: int, rounds: int = 8):
        self.centroids = x[np.random.default_rng(7).permutation(len(x))[:size]]
        for _ in range(rounds):
            mine = self.nearest(x)
            self.centroids = np.array([x[mine == i].mean(0) if (mine == i).any() else c for i, c in enumerate(self.centroids)])
        self.radii = np.zeros(len(self.centroids))

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return ((self.centroids ** 2).sum(1) - 2 * x @ self.centroids.T).argmin(1)

    def distance(self, x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        return np.sqrt(((x - self.centroids[centroid]) ** 2).sum(1))

    def bounds(self, q: np.ndarray) -> np.ndarray:
        """The most that q's product with a vector of each centroid can be, rounding included."""
        bound = self.centroids @ q + np.sqrt(q @ q) * self.radii
        return bound + 1e-9 * np.abs(bound) + 1e-9


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """All pairs of centroids and the sum of their bounds, largest first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, seen = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heappop(heap)
        yield int(a[i]), int(b[j]), -bound
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heappush(heap, (-first[a[i]] - second[b[j]], i, j))


def top(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores where `among` is true; ties go to the first."""
    at = np.flatnonzero(among)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]


class Cells:
    """Which cells hold rows, and in which part of the index each is stored."""

    def __init__(self, books: list[Codebook], rows_in: np.ndarray):
        self.books, self.filled = books, rows_in > 0
        # Cells follow each other until a shelf is full; one that is too large is split by a hash.
        self.shelf = ((np.cumsum(rows_in) - rows_in.ravel()) // PART_ROWS).reshape(rows_in.shape)
        on_shelf = np.bincount(self.shelf.ravel(), rows_in.ravel()).astype(np.int64)
        self.splits = np.maximum(1, -(-on_shelf // (2 * PART_ROWS)))
        self.shelves = len(np.unique(self.shelf[self.filled]))

    def parts(self, q: np.ndarray, least: float) -> list[tuple[int, int]]:
        """Parts that can hold a row scoring `least` or more with q."""
        met: set[int] = set()
        for a, b, bound in walk(*(book.bounds(h[0]) for book, h in zip(self.books, halves(q[None])))):
            if bound < least or len(met) == self.shelves:
                break
            if self.filled[a, b]:
                met.add(int(self.shelf[a, b]))
        return [(s, k) for s in met for k in range(self.splits[s])]


class Index:
    """All rows in parts of a bounded size, and the sample that first scores come from."""

    def __init__(self, rows: DataFrame, total: int):
        picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < SAMPLE / max(total, 1) * (1 << 30)
        self.sample = rows.where(picked if total > SAMPLE else F.lit(True)).limit(SAMPLE).toArrow().sort_by("id")
        x = matrix(self.sample.column("v"))
        size = min(CENTROIDS, len(x), 1 + total // PER_CENTROID)
        books = [Codebook(h, size) for h in halves(x)]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    table = pa.Table.from_batches([batch])
                    sides = halves(matrix(table.column("v")))
                    at = [b.nearest(h) for b, h in zip(books, sides)]
                    far = [b.distance(h, a) for b, h, a in zip(books, sides, at)]
                    for name, values in zip(("one", "two", "far_one", "far_two"), (*at, *far)):
                        table = table.append_column(name, pa.array(values))
                    yield from table.to_batches()

        placed = rows.mapInArrow(place, "id long, label string, v array<double>, asks boolean, one long, two long, "
                                        "far_one double, far_two double").checkpoint()
        # At most one row for each cell.
        cells = placed.groupBy("one", "two").agg(F.count("*").alias("n"), F.max("far_one").alias("r1"), F.max("far_two").alias("r2"))
        rows_in = np.zeros((size, size), np.int64)
        for c in cells.collect():
            rows_in[c.one, c.two] = c.n
            books[0].radii[c.one] = max(books[0].radii[c.one], c.r1)
            books[1].radii[c.two] = max(books[1].radii[c.two], c.r2)
        self.cells = Cells(books, rows_in)

        def find(table: np.ndarray, at: Column) -> Column:
            return F.element_at(F.array(*[F.lit(int(x)) for x in table.ravel()]), (at + 1).cast("int"))

        shelved = placed.select(find(self.cells.shelf, F.col("one") * size + F.col("two")).alias("shelf"), "id", "label", "v")
        self.held = shelved.withColumn("split", F.pmod(F.xxhash64("id"), find(self.cells.splits, F.col("shelf"))))
        self.anchors = placed.where("asks").select("id", "label", "v")

    def search(self, anchors: DataFrame, seek: Callable, columns: str) -> DataFrame:
        """Rows that `seek(anchor, ids, labels, scores)` picks, from all parts that can hold some.

        It yields tuples of `columns`, whose last is a score, and is asked about the sample first:
        the least of those scores, or minus infinity, is what other parts must be able to reach.
        """
        names = [c.split()[0] for c in columns.split(",")]
        types = pa.schema([(c.split()[0], pa.float64() if c.split()[1] == "double" else pa.int64()) for c in columns.split(",")])
        sample = (self.sample.column("id").to_numpy(), np.array(self.sample.column("label").to_pylist(), object),
                  matrix(self.sample.column("v")))

        cells = self.cells

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for i, (anchor, q) in enumerate(zip(batch.to_pylist(), matrix(batch.column("v")) if batch.num_rows else [])):
                    least = seek(anchor, sample[0], sample[1], sample[2] @ q, sampled=True)
                    out += [(i, s, k) for s, k in cells.parts(q, least)]
                if out:
                    at, shelf, split = map(list, zip(*out))
                    table = pa.Table.from_batches([batch]).take(pa.array(at))
                    yield from table.append_column("to_shelf", pa.array(shelf, pa.int64())).append_column(
                        "to_split", pa.array(split, pa.int64())).to_batches(max_chunksize=5_000)

        def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
            found = []
            if held.num_rows and asked.num_rows:
                held = held.sort_by("id")
                ids, labels = held.column("id").to_numpy(), np.array(held.column("label").to_pylist(), object)
                x = matrix(held.column("v"))
                for begin in range(0, asked.num_rows, 64):
                    some = asked.slice(begin, 64)
                    for anchor, scores in zip(some.drop_columns(["a_v"]).to_pylist(), matrix(some.column("a_v")) @ x.T):
                        anchor = {c.removeprefix("a_"): v for c, v in anchor.items()}
                        found += seek(anchor, ids, labels, scores)
            return pa.table([list(c) for c in zip(*found)] if found else [[] for _ in names], schema=types)

        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in anchors.schema)
        asked = anchors.mapInArrow(ask, f"{ddl}, to_shelf long, to_split long")
        asked = asked.toDF(*[c if c.startswith("to_") else f"a_{c}" for c in asked.columns])
        return self.held.groupBy("shelf", "split").cogroup(asked.groupBy("to_shelf", "to_split")).applyInArrow(compare, columns)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    An anchor's positives are the other rows of its label with the largest inner products.
    For each, the best rows of other labels within the window of its score follow, nearest
    first; ties go to the smaller id, and a pair without any has no row.

    Rows without an id, label or vector, with a null or non-finite component, or with fewer
    or more components than most rows take no part.  Of rows that repeat an id, the one
    with the smallest label and vector counts.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), v.alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks")).where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*").checkpoint()
    size, total = rows.agg(F.mode(F.size("v")), F.count("*")).first()
    if not total or not size:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score double, negative_score double")
    rows = rows.where(F.size("v") == size)
    index = Index(rows, total)

    def seek_positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, sampled: bool = False):
        best = top(scores, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        if sampled:
            return scores[best[-1]] if len(best) == positives else -np.inf
        return [(anchor["id"], ids[i], scores[i]) for i in best]

    def seek_negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, sampled: bool = False):
        other, found, least = labels != anchor["label"], [], np.inf
        for positive, score in zip(anchor["ids"], anchor["scores"]):
            low, high = LOWEST * score, HIGHEST * score
            best = top(scores, other & (100 * scores >= low) & (100 * scores <= high), negatives)
            least = min(least, scores[best[-1]] if len(best) == negatives else low / 100)
            found += [(anchor["id"], positive, ids[i], score, scores[i]) for i in best]
        return least if sampled else found

    def best_first(by: Sequence[str], score: str, other: str) -> Column:
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))

    pairs = index.search(index.anchors, seek_positives, "anchor long, positive long, score double")
    pairs = pairs.withColumn("rank", best_first(["anchor"], "score", "positive")).where(F.col("rank") <= positives)
    known = pairs.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "positive", "score"))).alias("p"))
    anchors = index.anchors.join(known, F.col("id") == F.col("anchor")).select(
        "id", "label", "v", F.col("p.positive").alias("ids"), F.col("p.score").alias("scores")).checkpoint()
    found = index.search(anchors, seek_negatives,
                         "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double")
    found = found.withColumn("rank", best_first(["anchor_id", "positive_id"], "negative_score", "negative_id"))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
